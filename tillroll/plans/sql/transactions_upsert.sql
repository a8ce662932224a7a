SELECT * FROM shop_transactions ANTI JOIN transaction_changes USING (transaction_id)
UNION ALL
SELECT transaction_id, customer_id, product, category, price, quantity, date
FROM deciding_changes
WHERE NOT cancelled
