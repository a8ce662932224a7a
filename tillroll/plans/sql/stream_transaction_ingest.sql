SELECT DISTINCT transaction_id, customer_id, product, category, price, quantity, date FROM records
