SELECT tx_hash, event_index, block_timestamp, contract_address
FROM l_act
WHERE event_name = 'EntrySold' AND tx_hash NOT IN (SELECT tx_hash FROM txs)
