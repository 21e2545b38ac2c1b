SELECT tx_dt, contract_address, CAST(sum(tot_txs_count) AS BIGINT) AS total_txs FROM gas GROUP BY ALL
