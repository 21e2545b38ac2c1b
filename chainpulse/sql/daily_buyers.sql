SELECT * FROM buyers
