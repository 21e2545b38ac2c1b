WITH pg AS (
  SELECT query_kind, query_id, page_number, arg_max_null(records, (fetched_at, coalesce(records, ''), records IS NOT NULL)) AS records
  FROM result_pages GROUP BY ALL
), arr AS (
  SELECT query_kind, query_id, json_extract(records, '$[*]') AS elems
  FROM pg WHERE json_type(CASE WHEN json_valid(records) THEN records END) = 'ARRAY'
), el AS (SELECT query_kind, query_id, unnest(elems) AS e FROM arr
), expected AS (
  SELECT query_kind, query_id, arg_max(total_rows, (fetched_at, total_rows)) AS total_rows FROM result_pages GROUP BY ALL
), landed AS (SELECT query_kind, query_id, count(*) AS n FROM el GROUP BY ALL
), fitting AS (
  SELECT x.query_kind, x.query_id, q.submitted_at
  FROM expected x LEFT JOIN landed l ON x.query_kind = l.query_kind AND x.query_id = l.query_id
  JOIN result_queries q ON q.query_id = x.query_id
  WHERE coalesce(l.n, 0) = x.total_rows AND q.start_date = DATE '2022-01-01' AND q.sender = '0x5da1d6df41047fb6f0ebc2f9d6ff15a65a16516e'
    AND list_sort(list_distinct(q.roles)) = list_sort(CASE WHEN x.query_kind = 'tickets' THEN
      ['0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2']
      ELSE ['0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2',
            '0x0834c7c33d45b3eb9728a96c0f898d47aac935ed4a22534bc72d51f4da951a3e'] END)
), used AS (SELECT query_kind, arg_max(query_id, (submitted_at, query_id)) AS query_id FROM fitting GROUP BY ALL)
SELECT TRY_CAST(left(json_extract_string(e, '$.tx_dt'), 10) AS DATE) AS tx_dt,
  CAST(sum(CASE WHEN query_kind = 'txs_and_gas' THEN CAST(json_extract(e, '$.tot_txs_count') AS BIGINT) END) AS BIGINT) AS tot_txs_count,
  sum(CASE WHEN query_kind = 'txs_and_gas' THEN CAST(json_extract(e, '$.tot_eth_fee') AS DOUBLE) END) AS tot_eth_fee,
  sum(CASE WHEN query_kind = 'tickets' THEN CAST(json_extract(e, '$.daily_eth_volume_tickets_sold') AS DOUBLE) END) AS daily_eth_volume_tickets_sold,
  sum(CASE WHEN query_kind = 'tickets' THEN CAST(json_extract(e, '$.daily_usd_volume_tickets_sold') AS DOUBLE) END) AS daily_usd_volume_tickets_sold,
  CAST(sum(CASE WHEN query_kind = 'users' THEN CAST(json_extract(e, '$.num_active_users') AS BIGINT) END) AS BIGINT) AS num_active_users
FROM el JOIN used USING (query_kind, query_id)
WHERE TRY_CAST(left(json_extract_string(e, '$.tx_dt'), 10) AS DATE) IS NOT NULL
GROUP BY 1
