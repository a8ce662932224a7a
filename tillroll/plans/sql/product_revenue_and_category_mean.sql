SELECT 'product' AS dimension, product AS member, sum(amount)::DOUBLE AS measure
FROM sales
GROUP BY product
UNION ALL
SELECT 'category', category, avg(amount)::DOUBLE
FROM sales
GROUP BY category
