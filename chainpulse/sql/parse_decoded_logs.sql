SELECT tx_hash, event_index, contract_address, event_name, block_timestamp,
  p_role AS role, p_sender AS sender, p_raffle AS raffle_id_text, p_buyer AS buyer
FROM pl
