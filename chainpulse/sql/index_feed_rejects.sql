-- after: _feed
, resp AS (
  SELECT response_id, http_status, body,
    json_type(CASE WHEN json_valid(body) THEN body END) AS body_type
  FROM index_responses
)
SELECT response_id, CAST(NULL AS VARCHAR) AS element_timestamp,
  CASE WHEN http_status <> 200 THEN 'http_status'
       WHEN body IS NULL OR body_type IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
       ELSE 'no_data' END AS reason
FROM resp
WHERE http_status <> 200 OR body IS NULL OR body_type IS DISTINCT FROM 'OBJECT'
   OR json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.data') = 0
UNION ALL
SELECT response_id, ts_text, 'bad_value' FROM readings WHERE value IS NULL
