SELECT tx_dt, contract_address, tot_txs_count, tot_eth_fee, avg_gas_eth_gas_fee_paid_by_smart_contract,
  avg(avg_gas_eth_gas_fee_paid_by_smart_contract) OVER (PARTITION BY tx_dt) AS ma_eth_gas_fee
FROM gas WHERE event_name = 'EntrySold'
