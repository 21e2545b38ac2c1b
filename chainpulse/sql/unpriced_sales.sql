SELECT tx_hash, event_index, block_timestamp, contract_address, date_trunc('hour', block_timestamp) AS sale_hour
FROM l_sal
WHERE event_name = 'EntrySold'
  AND date_trunc('hour', block_timestamp) NOT IN (SELECT hour FROM h)
