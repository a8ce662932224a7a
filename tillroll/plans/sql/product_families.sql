WITH RECURSIVE
partners AS MATERIALIZED (
    SELECT product, partner
    FROM product_links
    WHERE baskets >= 2
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY baskets DESC, partner) = 1
),
links AS (FROM partners UNION SELECT partner, product FROM partners),
reachable AS (
    SELECT product, product AS relative FROM partners
    UNION
    SELECT reachable.product, links.partner
    FROM reachable JOIN links ON reachable.relative = links.product
)
SELECT product, partner, min(reachable.relative) AS family, count(*) AS family_size
FROM partners JOIN reachable USING (product)
GROUP BY ALL
