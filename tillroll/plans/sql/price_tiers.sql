SELECT
    transaction_id,
    product,
    price,
    CASE
        WHEN price < 100 THEN 'Budget'
        WHEN price < 500 THEN 'Mid-range'
        WHEN price >= 500 THEN 'Premium'
    END AS price_category
FROM shop_transactions
