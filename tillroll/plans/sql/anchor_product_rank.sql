WITH RECURSIVE
nodes AS (
    SELECT product, count(*) AS partners, sum(baskets) AS strength, count(*) OVER () AS n
    FROM product_links
    GROUP BY product
),
flows AS MATERIALIZED (
    SELECT product, partner, baskets / strength AS part, n
    FROM product_links JOIN nodes USING (product)
),
scores AS (
    SELECT 0 AS step, product, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, partner, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN flows USING (product)
    WHERE step < 20
    GROUP BY step, partner, n
)
SELECT product, partners, score
FROM scores JOIN nodes USING (product)
WHERE step = 20
