-- after: _tracked _feed
, idx AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS tx_dt, arg_max_null(value, (fetched_at, response_id, ts, pos)) AS index_value
  FROM readings WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT g.tx_dt, g.total_txs, g.total_fee, idx.index_value
FROM (SELECT tx_dt, CAST(sum(tot_txs_count) AS BIGINT) AS total_txs,
        CAST(sum(tot_eth_fee) AS DECIMAL(38,18)) AS total_fee FROM gas GROUP BY tx_dt) g
LEFT JOIN idx USING (tx_dt)
