SELECT u.tx_dt, u.unique_txs, u.fee_once, r.report_txs, r.report_fee
FROM (SELECT tx_dt, CAST(count(*) AS BIGINT) AS unique_txs, CAST(sum(fee) AS DECIMAL(38,18)) AS fee_once
      FROM (SELECT DISTINCT tx_dt, tx_hash, tx_fee AS fee FROM pairs) GROUP BY tx_dt) u
JOIN (SELECT tx_dt, CAST(sum(tot_txs_count) AS BIGINT) AS report_txs,
        CAST(sum(tot_eth_fee) AS DECIMAL(38,18)) AS report_fee FROM gas GROUP BY tx_dt) r
USING (tx_dt)
