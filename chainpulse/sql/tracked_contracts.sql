SELECT 'activity' AS role_set, contract_address, min(block_timestamp) AS first_marker_ts
FROM markers GROUP BY contract_address
UNION ALL
SELECT 'sales', contract_address, min(block_timestamp)
FROM markers WHERE p_role = '0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2'
GROUP BY contract_address
