, periods AS (
  SELECT * FROM (VALUES
    ('Last 7 days', DATE '2024-06-30' - INTERVAL 7 DAY),
    ('Last month', DATE '2024-06-30' - INTERVAL 30 DAY),
    ('Last 3 months', DATE '2024-06-30' - INTERVAL 90 DAY),
    ('Last year', DATE '2024-06-30' - INTERVAL 365 DAY),
    ('This year', DATE '2024-01-01'),
    ('All time', DATE '0001-01-01')) v(period, cutoff)
)
SELECT p.period,
  CAST(coalesce((SELECT sum(tot_txs_count) FROM gas WHERE tx_dt > p.cutoff), 0) AS BIGINT) AS total_transactions,
  CAST(coalesce((SELECT sum(tot_eth_fee) FROM gas WHERE tx_dt > p.cutoff), 0) AS DECIMAL(38,18)) AS total_gas_fee,
  CAST(coalesce((SELECT sum(daily_eth_volume_tickets_sold) FROM tickets WHERE tx_dt > p.cutoff), 0) AS DECIMAL(38,18)) AS total_ticket_eth,
  CAST(coalesce((SELECT sum(daily_usd_volume_tickets_sold) FROM tickets WHERE tx_dt > p.cutoff), 0) AS DOUBLE) AS total_ticket_usd,
  (SELECT avg(num_active_users) FROM buyers WHERE tx_dt > p.cutoff) AS avg_daily_buyers
FROM periods p
