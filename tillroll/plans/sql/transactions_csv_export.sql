SELECT * FROM shop_transactions
