SELECT * FROM h
