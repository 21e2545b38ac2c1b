-- after: _feed
SELECT ts AS "timestamp", arg_max_null(value, (fetched_at, response_id, pos)) AS value
FROM readings WHERE ts IS NOT NULL GROUP BY ts ORDER BY ts DESC LIMIT 30
