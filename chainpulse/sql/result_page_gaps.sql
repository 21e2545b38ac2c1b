WITH meta AS (
  SELECT query_id, arg_max(total_rows, (fetched_at, total_rows, -page_size)) AS total_rows,
    arg_max(page_size, (fetched_at, total_rows, -page_size)) AS page_size
  FROM result_pages GROUP BY query_id
)
SELECT m.query_id, CAST(g.page_number AS INTEGER) AS page_number
FROM meta m, LATERAL (SELECT unnest(range(1, CAST(ceil(m.total_rows / m.page_size) AS BIGINT) + 1)) AS page_number) g
WHERE m.total_rows > 0 AND m.page_size > 0
  AND NOT EXISTS (SELECT 1 FROM result_pages r WHERE r.query_id = m.query_id AND r.page_number = g.page_number)
