-- Exact counts, which the estimate equals while a period has few buyers.
, periods(period, after) AS (VALUES
  ('Last 7 days', DATE '2024-06-23'), ('Last month', DATE '2024-05-31'), ('Last 3 months', DATE '2024-04-01'),
  ('Last year', DATE '2023-07-01'), ('This year', DATE '2024-01-01'), ('All time', DATE '0001-01-01'))
SELECT period, count(DISTINCT buyer) AS buyers FROM periods LEFT JOIN buyer_pairs ON tx_dt > after GROUP BY period
