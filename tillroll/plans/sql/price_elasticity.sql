SELECT
    category,
    count(*) AS n,
    CASE
        WHEN bool_or(price_varies AND quantity_varies) THEN sum(x * y) / sum(x * x)
        WHEN bool_or(price_varies) THEN 0
    END AS elasticity
FROM (
    SELECT
        category,
        ln(price) - avg(ln(price)) OVER peers AS x,
        ln(quantity) - avg(ln(quantity)) OVER peers AS y,
        count(DISTINCT price) OVER peers > 1 AS price_varies,
        count(DISTINCT quantity) OVER peers > 1 AS quantity_varies
    FROM shop_transactions
    WHERE product IS NOT NULL AND category IS NOT NULL AND price > 0 AND quantity > 0
    WINDOW peers AS (PARTITION BY category, product)
)
GROUP BY category
