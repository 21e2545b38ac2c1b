SELECT tx_dt, buyer FROM buyer_pairs
