SELECT
    transaction_id,
    product,
    price,
    middle::DOUBLE AS median_price,
    CASE WHEN exact > middle THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT *, price::DECIMAL(28, 3) AS exact, median(exact) OVER (PARTITION BY product) AS middle
    FROM shop_transactions
    WHERE product IS NOT NULL AND price > 0
)
WHERE exact > 3 * middle OR 3 * exact < middle
