WITH singles AS (SELECT product, count(*) AS n FROM basket_items GROUP BY product)
SELECT
    link.product AS product_a,
    link.partner AS product_b,
    baskets,
    baskets * (SELECT count(DISTINCT basket) FROM basket_items) / (a.n * b.n) AS lift
FROM product_links link
JOIN singles a ON a.product = link.product
JOIN singles b ON b.product = link.partner
WHERE link.product < link.partner AND baskets >= 3
