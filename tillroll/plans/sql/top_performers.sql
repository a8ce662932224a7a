SELECT product, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold
FROM sales
GROUP BY product
ORDER BY sum(amount) DESC NULLS LAST, product NULLS LAST
LIMIT 5
