SELECT a.contract_address, a.log_pairs, a.distinct_txs, a.fee_per_log, o.fee_once,
  a.first_day, a.last_day, a.active_days
FROM (SELECT contract_address, CAST(count(*) AS BIGINT) AS log_pairs,
        CAST(count(DISTINCT tx_hash) AS BIGINT) AS distinct_txs,
        CAST(sum(tx_fee) AS DECIMAL(38,18)) AS fee_per_log,
        min(tx_dt) AS first_day, max(tx_dt) AS last_day,
        CAST(count(DISTINCT tx_dt) AS BIGINT) AS active_days
      FROM pairs GROUP BY contract_address) a
JOIN (SELECT contract_address, CAST(sum(fee) AS DECIMAL(38,18)) AS fee_once
      FROM (SELECT DISTINCT contract_address, tx_hash, tx_fee AS fee FROM pairs) GROUP BY contract_address) o
USING (contract_address)
