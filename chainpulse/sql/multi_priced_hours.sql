SELECT hour, CAST(count(*) AS BIGINT) AS price_rows, min(avg_token_price_usd) AS min_price,
  max(avg_token_price_usd) AS max_price
FROM h GROUP BY hour HAVING count(*) > 1
