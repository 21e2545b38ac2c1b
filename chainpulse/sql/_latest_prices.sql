-- Mean payment-token price of each hour that has one.
WITH quoted AS (SELECT hour, avg(price) AS price FROM token_prices WHERE symbol = 'WETH' GROUP BY hour)
