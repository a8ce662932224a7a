SELECT
    product,
    category,
    count(*) AS purchase_count,
    sum(amount)::DOUBLE AS total_revenue,
    avg(amount)::DOUBLE AS avg_order_value
FROM sales
GROUP BY product, category
ORDER BY sum(amount) DESC NULLS LAST, product NULLS LAST, category NULLS LAST
LIMIT 10
