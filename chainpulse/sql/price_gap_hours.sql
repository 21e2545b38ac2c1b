SELECT g.hour FROM (
  SELECT unnest(generate_series(TIMESTAMPTZ '2022-01-01 01:00:00+00',
    (SELECT date_trunc('hour', max(block_timestamp)) FROM event_logs), INTERVAL 1 HOUR)) AS hour
) g
WHERE g.hour NOT IN (SELECT hour FROM token_prices WHERE symbol = 'WETH')
