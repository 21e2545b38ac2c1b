SELECT tx_dt, contract_address, CAST(sum(tot_eth_fee) AS DECIMAL(38,18)) AS total_fee FROM gas GROUP BY ALL
