-- after: _tracked _feed
, idx AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS tx_dt, arg_max_null(value, (fetched_at, response_id, ts, pos)) AS index_value
  FROM readings WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT t.tx_dt, t.daily_eth_volume_tickets_sold, t.daily_usd_volume_tickets_sold, idx.index_value
FROM tickets t LEFT JOIN idx USING (tx_dt)
