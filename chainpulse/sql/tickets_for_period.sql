SELECT * FROM tickets ORDER BY tx_dt
