WITH labelled AS (
    SELECT
        customer_id,
        amount,
        CASE
            WHEN sum(amount) OVER (PARTITION BY customer_id) > 10000 THEN 'High Value'
            WHEN sum(amount) OVER (PARTITION BY customer_id) > 5000 THEN 'Medium Value'
            ELSE 'Low Value'
        END AS worth,
        CASE
            WHEN price < 100 THEN 'Budget'
            WHEN price < 500 THEN 'Mid-range'
            WHEN price >= 500 THEN 'Premium'
        END AS tier
    FROM sales
)
SELECT
    if(grouping(worth) = 1, 'All', worth) AS segment,
    if(grouping(tier) = 1, 'All', tier) AS price_category,
    count(*) AS row_count,
    count(DISTINCT [customer_id]) AS customers,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM labelled
GROUP BY GROUPING SETS ((worth, tier), (worth), (tier))
