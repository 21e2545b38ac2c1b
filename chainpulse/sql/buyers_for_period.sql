SELECT * FROM buyers ORDER BY tx_dt
