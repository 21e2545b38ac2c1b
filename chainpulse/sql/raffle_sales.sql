SELECT contract_address, contract_address || '_' || raffle_number AS raffle_id,
  CAST(sum(tot_token_spent) AS DECIMAL(38,18)) AS eth_volume, sum(tot_usd_spent) AS usd_volume,
  CAST(count(*) AS BIGINT) AS sale_rows, CAST(count(DISTINCT ticket_buyer_address) AS BIGINT) AS buyers,
  min(tx_timestamp) AS first_sale
FROM sales GROUP BY ALL
