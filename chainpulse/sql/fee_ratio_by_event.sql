SELECT event_name, sum(avg_gas_eth_gas_fee_paid_by_smart_contract) AS avg_eth_gas_fee_by_event
FROM gas GROUP BY ALL
