SELECT tx_hash, event_index, block_timestamp, contract_address, event_name, p_role AS role,
  p_role = '0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2' AS in_sales_set
FROM markers
