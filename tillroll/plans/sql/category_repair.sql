WITH usual AS (
    SELECT product, category AS new_category
    FROM sales
    WHERE category <> ''
    GROUP BY product, category
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1
)
SELECT transaction_id, product, category AS old_category, new_category
FROM sales JOIN usual USING (product)
WHERE category IS DISTINCT FROM new_category
