SELECT 'txs_and_gas' AS dataset, DATE '2024-06-30' AS as_of, CAST(count(*) AS BIGINT) AS "rows" FROM gas
UNION ALL SELECT 'tickets', DATE '2024-06-30', CAST(count(*) AS BIGINT) FROM tickets
UNION ALL SELECT 'users', DATE '2024-06-30', CAST(count(*) AS BIGINT) FROM buyers
