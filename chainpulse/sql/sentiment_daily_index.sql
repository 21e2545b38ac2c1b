-- after: _feed
SELECT ts AS "timestamp",
  arg_max_null(value, (fetched_at, response_id, pos)) AS value,
  arg_max_null(value_classification, (fetched_at, response_id, pos)) AS value_classification,
  CAST(count(DISTINCT value) AS BIGINT) AS revisions
FROM readings WHERE ts IS NOT NULL GROUP BY ts
