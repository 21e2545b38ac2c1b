, asked AS (
  SELECT query_id, timezone('UTC', CAST(start_date AS TIMESTAMP)) AS start, sender, roles FROM result_queries
  WHERE start_date IS NOT NULL AND sender IS NOT NULL AND roles IS NOT NULL
),
own AS (
  SELECT DISTINCT query_id, start, contract_address FROM asked JOIN pl ON p_sender = sender AND list_contains(roles, p_role) AND block_timestamp > start
),
l AS (SELECT own.query_id, own.start, pl.* FROM pl JOIN own USING (contract_address) WHERE block_timestamp > start),
g AS (
  SELECT query_id, tx_dt, CAST(sum(n) AS BIGINT) AS tot_txs_count, sum(fee) AS tot_eth_fee FROM (
    SELECT query_id, log_dt AS tx_dt, l.contract_address, event_name, count(DISTINCT l.tx_hash) AS n, sum(t.tx_fee) AS fee
    FROM l JOIN chain_transactions t ON l.tx_hash = t.tx_hash AND t.block_timestamp > start GROUP BY ALL) GROUP BY ALL
),
hours AS (SELECT hour, avg(price) AS price FROM token_prices WHERE symbol = 'WETH' GROUP BY hour, token_address, decimals),
v AS (
  SELECT query_id, log_dt AS tx_dt, sum(m.amount) AS eth, sum(CAST(m.amount AS DOUBLE) * h.price) AS usd
  FROM l JOIN eth_transfers m ON l.tx_hash = m.tx_hash JOIN hours h ON date_trunc('hour', l.block_timestamp) = h.hour AND h.hour > start
  WHERE event_name = 'EntrySold' GROUP BY ALL
),
b AS (
  SELECT query_id, tx_dt, count(*) AS users FROM (
    SELECT DISTINCT query_id, log_dt AS tx_dt, p_buyer FROM l JOIN chain_transactions t ON l.tx_hash = t.tx_hash
    WHERE event_name = 'EntrySold' AND t.block_timestamp > start AND t.eth_value > 0) GROUP BY ALL
)
SELECT query_id, tx_dt, tot_txs_count, tot_eth_fee, CAST(eth AS DECIMAL(38,18)) AS daily_eth_volume_tickets_sold,
  usd AS daily_usd_volume_tickets_sold, users AS num_active_users
FROM g FULL JOIN v USING (query_id, tx_dt) FULL JOIN b USING (query_id, tx_dt)
