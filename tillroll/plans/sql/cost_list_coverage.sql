SELECT
    product,
    'no_cost' AS status,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM sales ANTI JOIN product_costs USING (product)
WHERE product IS NOT NULL
GROUP BY product
UNION ALL
SELECT product, 'never_sold', 0, 0
FROM product_costs ANTI JOIN sales USING (product)
