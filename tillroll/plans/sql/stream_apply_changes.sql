SELECT transaction_id, customer_id, product, category, price, quantity, date, change_id
FROM deciding_changes
WHERE NOT cancelled
