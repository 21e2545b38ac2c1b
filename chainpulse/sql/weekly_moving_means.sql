, per_day AS (
  SELECT tx_dt, sum(tot_txs_count) AS txs, sum(tot_eth_fee) AS fee, 0 AS eth, 0 AS usd, 0 AS users FROM gas GROUP BY tx_dt
  UNION ALL SELECT tx_dt, 0, 0, daily_eth_volume_tickets_sold, daily_usd_volume_tickets_sold, 0 FROM tickets
  UNION ALL SELECT tx_dt, 0, 0, 0, 0, num_active_users FROM buyers
),
ends AS (SELECT min(tx_dt) AS a, max(tx_dt) AS b FROM per_day),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS tx_dt FROM ends WHERE a IS NOT NULL),
sums AS (
  SELECT days.tx_dt, coalesce(sum(CAST(txs AS DOUBLE)), 0) AS txs, coalesce(sum(CAST(fee AS DOUBLE)), 0) AS fee,
    coalesce(sum(CAST(eth AS DOUBLE)), 0) AS eth, coalesce(sum(usd), 0) AS usd, coalesce(sum(CAST(users AS DOUBLE)), 0) AS users
  FROM days LEFT JOIN per_day USING (tx_dt) GROUP BY ALL
)
SELECT a.tx_dt, avg(b.txs) AS mean_txs, avg(b.fee) AS mean_eth_fee, avg(b.eth) AS mean_ticket_eth, avg(b.usd) AS mean_ticket_usd,
  avg(b.users) AS mean_buyers
FROM sums a JOIN sums b ON b.tx_dt BETWEEN a.tx_dt - 6 AND a.tx_dt GROUP BY a.tx_dt
