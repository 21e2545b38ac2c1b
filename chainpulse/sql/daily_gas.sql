SELECT tx_dt, contract_address, event_name, tot_txs_count, tot_eth_fee,
  avg_gas_eth_gas_fee_paid_by_smart_contract, running_avg_fee
FROM gas
