SELECT tx_dt, avg(avg_gas_eth_gas_fee_paid_by_smart_contract) AS ma_eth_gas_fee
FROM gas WHERE event_name = 'EntrySold' GROUP BY ALL
