-- Shared steps: payload fields, discovered contracts and their logs after the start.
WITH pl AS (
  SELECT *,
    json_extract_string(obj, '$.role') AS p_role,
    json_extract_string(obj, '$.sender') AS p_sender,
    json_extract_string(obj, '$.raffleId') AS p_raffle,
    json_extract_string(obj, '$.buyer') AS p_buyer,
    CAST(timezone('UTC', block_timestamp) AS DATE) AS log_dt
  FROM (
    SELECT *,
      CASE WHEN json_type(CASE WHEN json_valid(decoded_log) THEN decoded_log END) = 'OBJECT'
           THEN decoded_log END AS obj
    FROM event_logs
  )
),
markers AS (
  SELECT * FROM pl
  WHERE block_timestamp > TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND p_role IN ('0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2',
                   '0x0834c7c33d45b3eb9728a96c0f898d47aac935ed4a22534bc72d51f4da951a3e')
    AND p_sender = '0x5da1d6df41047fb6f0ebc2f9d6ff15a65a16516e'
),
act AS (SELECT DISTINCT contract_address FROM markers),
sal AS (SELECT DISTINCT contract_address FROM markers
        WHERE p_role = '0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2'),
l_act AS (SELECT * FROM pl WHERE block_timestamp > TIMESTAMPTZ '2022-01-01 00:00:00+00'
          AND contract_address IN (SELECT contract_address FROM act)),
l_sal AS (SELECT * FROM pl WHERE block_timestamp > TIMESTAMPTZ '2022-01-01 00:00:00+00'
          AND contract_address IN (SELECT contract_address FROM sal)),
txs AS (SELECT * FROM chain_transactions WHERE block_timestamp > TIMESTAMPTZ '2022-01-01 00:00:00+00'),
pairs AS (
  SELECT l.tx_hash, l.event_index, l.log_dt AS tx_dt, l.contract_address, l.event_name, t.tx_fee, t.eth_value
  FROM l_act l JOIN txs t ON l.tx_hash = t.tx_hash
),
gas_groups AS (
  SELECT tx_dt, contract_address, event_name,
    CAST(count(DISTINCT tx_hash) AS BIGINT) AS tot_txs_count,
    CAST(sum(tx_fee) AS DECIMAL(38,18)) AS tot_eth_fee,
    CAST(sum(tx_fee) AS DOUBLE) / count(DISTINCT tx_hash) AS avg_gas_eth_gas_fee_paid_by_smart_contract
  FROM pairs GROUP BY ALL
),
gas AS (
  SELECT *, avg(avg_gas_eth_gas_fee_paid_by_smart_contract) OVER (
    ORDER BY tx_dt RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg_fee
  FROM gas_groups
),
h AS (
  SELECT 'ETH' AS symbol, hour, token_address, decimals, avg(price) AS avg_token_price_usd
  FROM token_prices
  WHERE hour > TIMESTAMPTZ '2022-01-01 00:00:00+00' AND symbol = 'WETH'
  GROUP BY ALL
),
sales AS (
  SELECT l.tx_hash, l.block_timestamp AS tx_timestamp, l.contract_address, l.log_dt AS tx_dt,
    l.p_raffle AS raffle_number, l.p_buyer AS ticket_buyer_address, h.symbol AS payment_method_token,
    h.avg_token_price_usd, t.amount AS tot_token_spent,
    CAST(t.amount AS DOUBLE) * h.avg_token_price_usd AS tot_usd_spent
  FROM l_sal l
  JOIN eth_transfers t ON l.tx_hash = t.tx_hash
  JOIN h ON date_trunc('hour', l.block_timestamp) = h.hour
  WHERE l.event_name = 'EntrySold'
),
tickets AS (
  SELECT tx_dt, CAST(sum(tot_token_spent) AS DECIMAL(38,18)) AS daily_eth_volume_tickets_sold,
    sum(tot_usd_spent) AS daily_usd_volume_tickets_sold
  FROM sales GROUP BY ALL
),
buyer_pairs AS (
  SELECT DISTINCT l.log_dt AS tx_dt, l.p_buyer AS buyer
  FROM l_act l
  WHERE l.event_name = 'EntrySold'
    AND l.tx_hash IN (SELECT tx_hash FROM txs WHERE eth_value > 0)
),
buyers AS (
  SELECT tx_dt, num_active_users, avg(num_active_users) OVER (
    ORDER BY tx_dt RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_num_active_users
  FROM (SELECT tx_dt, CAST(count(*) AS BIGINT) AS num_active_users FROM buyer_pairs GROUP BY ALL)
)
