SELECT l.tx_hash, l.event_index, l.log_dt AS tx_dt, l.contract_address, l.p_buyer AS buyer, t.eth_value
FROM l_act l JOIN txs t ON l.tx_hash = t.tx_hash
WHERE l.event_name = 'EntrySold' AND t.eth_value > 0
