SELECT tx_hash, block_number, block_timestamp, event_index, contract_address, event_name,
  decoded_log, _inserted_timestamp
FROM l_sal
