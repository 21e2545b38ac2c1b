-- after: _tracked _latest_prices
, taken AS (
  SELECT * FROM pl QUALIFY row_number() OVER (PARTITION BY tx_hash, event_index ORDER BY _inserted_timestamp DESC) = 1
),
sold AS (
  SELECT *, count(*) OVER (PARTITION BY tx_hash, contract_address) AS n FROM taken
  WHERE event_name = 'EntrySold' AND contract_address IN (SELECT contract_address FROM sal)
    AND block_timestamp > TIMESTAMPTZ '2022-01-01 00:00:00+00'
),
paid AS (
  SELECT tx_hash, payee, sum(amount) AS eth FROM (
    SELECT DISTINCT tx_hash, identifier, eth_to_address AS payee, amount FROM eth_transfers WHERE eth_from_address <> eth_to_address
  ) GROUP BY ALL
),
shared AS (
  SELECT s.*, coalesce(CAST(p.eth AS DOUBLE) / s.n, 0) AS eth_paid
  FROM sold s LEFT JOIN paid p ON s.tx_hash = p.tx_hash AND s.contract_address = p.payee
)
SELECT s.tx_hash, s.event_index, s.block_timestamp AS tx_timestamp, s.contract_address, s.p_raffle AS raffle_number,
  s.p_buyer AS ticket_buyer_address, s.eth_paid, s.eth_paid * coalesce(q.price, 0) AS usd_paid
FROM shared s ASOF LEFT JOIN quoted q ON s.block_timestamp >= q.hour
