WITH needed AS (
    SELECT greatest(3, ceil(count(DISTINCT basket) / 2000)) AS baskets FROM basket_items
),
twos AS MATERIALIZED (
    SELECT basket, [a.product, b.product] AS members
    FROM basket_items a JOIN basket_items b USING (basket)
    WHERE a.product < b.product
    QUALIFY count(*) OVER (PARTITION BY members) >= (FROM needed)
),
threes AS MATERIALIZED (
    SELECT a.basket, list_append(a.members, b.members[2]) AS three
    FROM twos a JOIN twos b ON a.basket = b.basket AND a.members[2] = b.members[1]
    QUALIFY count(*) OVER (PARTITION BY three) >= (FROM needed)
),
fours AS (
    SELECT a.basket, list_append(a.three, b.three[3]) AS four
    FROM threes a JOIN threes b ON a.basket = b.basket AND a.three[2:3] = b.three[1:2]
    QUALIFY count(*) OVER (PARTITION BY four) >= (FROM needed)
)
SELECT
    members[1] AS product_1,
    members[2] AS product_2,
    members[3] AS product_3,
    members[4] AS product_4,
    len(members)::INT AS set_size,
    count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ALL
