WITH el AS (
  SELECT r.response_id, r.fetched_at, u.pos, u.e
  FROM (
    SELECT response_id, fetched_at, body FROM index_responses
    WHERE http_status = 200
      AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
      AND json_type(body, '$.data') = 'ARRAY'
  ) r,
  LATERAL (SELECT generate_subscripts(json_extract(r.body, '$.data[*]'), 1) - 1 AS pos,
                  unnest(json_extract(r.body, '$.data[*]')) AS e) u
),
readings AS (
  SELECT response_id, fetched_at, pos,
    CASE WHEN regexp_matches(trim(json_extract_string(e, '$.timestamp')), '^[+-]?[0-9]+$')
          AND TRY_CAST(trim(json_extract_string(e, '$.timestamp')) AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
         THEN to_timestamp(CAST(trim(json_extract_string(e, '$.timestamp')) AS BIGINT)) END AS ts,
    CASE WHEN regexp_matches(trim(json_extract_string(e, '$.value')), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(json_extract_string(e, '$.value')) AS INTEGER) END AS value,
    json_extract_string(e, '$.value_classification') AS value_classification,
    json_extract_string(e, '$.timestamp') AS ts_text
  FROM el
)
