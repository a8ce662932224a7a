SELECT transaction_id, customer_id, product, category, price, quantity, date FROM new_records
