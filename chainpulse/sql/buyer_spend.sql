SELECT ticket_buyer_address, CAST(sum(tot_token_spent) AS DECIMAL(38,18)) AS eth_spent,
  sum(tot_usd_spent) AS usd_spent, CAST(count(*) AS BIGINT) AS sale_rows,
  CAST(count(DISTINCT tx_dt) AS BIGINT) AS active_days, max(tx_timestamp) AS last_sale
FROM sales GROUP BY ALL
