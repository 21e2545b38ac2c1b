SELECT tx_hash, block_number, block_timestamp, event_index, contract_address, event_name,
  decoded_log, _inserted_timestamp, contract_address || '_' || p_raffle AS raffle_id
FROM l_act
