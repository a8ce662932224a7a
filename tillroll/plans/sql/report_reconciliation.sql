WITH members AS (
    SELECT
        unnest(['product', 'month', 'customer']) AS dimension,
        unnest([product, month(day)::VARCHAR, customer_id]) AS member,
        amount
    FROM sales
)
SELECT
    dimension,
    count(DISTINCT member) AS members,
    coalesce(sum(amount) FILTER (member IS NOT NULL), 0)::DOUBLE AS attributed_revenue,
    count(members.dimension) FILTER (member IS NULL) AS unattributed_rows,
    coalesce(sum(amount) FILTER (member IS NULL), 0)::DOUBLE AS unattributed_revenue,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM (SELECT unnest(['product', 'month', 'customer']) AS dimension)
LEFT JOIN members USING (dimension)
GROUP BY dimension
