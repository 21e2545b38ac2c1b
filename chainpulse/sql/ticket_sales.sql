SELECT tx_hash, tx_timestamp, raffle_number, ticket_buyer_address, payment_method_token,
  avg_token_price_usd, tot_token_spent, tot_usd_spent
FROM sales
