SELECT tx_dt, contract_address, event_name, tx_hash, CAST(count(*) AS BIGINT) AS pair_count,
  CAST(sum(tx_fee) AS DECIMAL(38,18)) AS counted_fee
FROM pairs GROUP BY ALL HAVING count(*) > 1
