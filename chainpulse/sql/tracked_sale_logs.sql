SELECT tx_hash, event_index, block_timestamp, contract_address, log_dt AS tx_dt,
  p_raffle AS raffle_id_text, p_buyer AS buyer
FROM l_act WHERE event_name = 'EntrySold'
