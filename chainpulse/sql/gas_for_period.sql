SELECT * FROM gas ORDER BY tx_dt
