-- after: _tracked _latest_prices
, moves AS (
  SELECT DISTINCT tx_hash, identifier, block_timestamp, eth_from_address AS payer, eth_to_address AS payee, amount
  FROM eth_transfers WHERE block_timestamp > TIMESTAMPTZ '2022-01-01 00:00:00+00'
),
valued AS (SELECT m.*, coalesce(q.price, 0) AS price FROM moves m ASOF LEFT JOIN quoted q ON m.block_timestamp >= q.hour),
sides AS (
  SELECT payee AS contract_address, block_timestamp, amount AS got, 0 AS paid, price FROM valued
  UNION ALL
  SELECT payer, block_timestamp, 0, amount, price FROM valued
),
days AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS tx_dt, contract_address, sum(got) AS eth_received, sum(paid) AS eth_paid_out,
    sum(CAST(got AS DOUBLE) * price) AS usd_received, sum(CAST(paid AS DOUBLE) * price) AS usd_paid_out
  FROM sides WHERE contract_address IN (SELECT contract_address FROM sal) GROUP BY ALL
)
SELECT tx_dt, contract_address, eth_received, eth_paid_out,
  sum(eth_received - eth_paid_out) OVER (PARTITION BY contract_address ORDER BY tx_dt) AS eth_balance_change,
  usd_received, usd_paid_out
FROM days
