SELECT tx_hash, event_index, tx_dt, contract_address, event_name, tx_fee, eth_value FROM pairs
