SELECT s.tx_hash, s.sale_rows, s.counted_eth, t.transfer_eth
FROM (SELECT tx_hash, CAST(count(*) AS BIGINT) AS sale_rows,
        CAST(sum(tot_token_spent) AS DECIMAL(38,18)) AS counted_eth
      FROM sales GROUP BY tx_hash HAVING count(*) > 1) s
JOIN (SELECT tx_hash, CAST(sum(amount) AS DECIMAL(38,18)) AS transfer_eth
      FROM eth_transfers GROUP BY tx_hash) t USING (tx_hash)
