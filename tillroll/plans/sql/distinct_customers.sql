SELECT DISTINCT customer_id FROM shop_transactions
