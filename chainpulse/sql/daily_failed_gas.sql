SELECT tx_dt, contract_address, count(*) AS failed_txs_count, sum(fee) AS failed_eth_fee, sum(reported) AS reported_eth_fee
FROM (
  SELECT l.log_dt AS tx_dt, l.contract_address, l.tx_hash, max(t.tx_fee) AS fee, sum(t.tx_fee) AS reported
  FROM l_act l JOIN txs t ON l.tx_hash = t.tx_hash WHERE t.status = 'FAIL' GROUP BY ALL
) GROUP BY ALL
