SELECT tx_dt, contract_address, event_name, CAST(count(*) AS BIGINT) AS tot_txs_count,
  CAST(sum(fee) AS DECIMAL(38,18)) AS tot_eth_fee_once, CAST(sum(fee) AS DOUBLE) / count(*) AS avg_fee_per_tx
FROM (SELECT DISTINCT tx_dt, contract_address, event_name, tx_hash, tx_fee AS fee FROM pairs)
GROUP BY ALL
