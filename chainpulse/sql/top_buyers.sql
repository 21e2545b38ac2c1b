SELECT CAST(row_number() OVER (ORDER BY eth_spent DESC, ticket_buyer_address) AS INTEGER) AS rank,
  ticket_buyer_address, eth_spent, usd_spent
FROM (SELECT ticket_buyer_address, CAST(sum(tot_token_spent) AS DECIMAL(38,18)) AS eth_spent,
        sum(tot_usd_spent) AS usd_spent
      FROM sales WHERE ticket_buyer_address IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 100
