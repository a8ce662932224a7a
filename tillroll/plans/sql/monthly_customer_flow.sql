WITH active AS (
    SELECT DISTINCT
        customer_id,
        date_trunc('month', day) AS start,
        start = date_trunc('month', min(day) OVER (PARTITION BY customer_id)) AS is_first
    FROM purchases
),
moves AS (
    SELECT
        coalesce(b.start, a.start + INTERVAL 1 MONTH) AS start,
        CASE
            WHEN b.start IS NULL THEN 'lapsed'
            WHEN a.start IS NOT NULL THEN 'retained'
            WHEN b.is_first THEN 'new'
            ELSE 'returned'
        END AS kind
    FROM active a FULL JOIN active b
        ON a.customer_id = b.customer_id AND a.start + INTERVAL 1 MONTH = b.start
)
SELECT
    year(start)::INT AS year,
    month(start)::INT AS month,
    count(*) FILTER (kind = 'new') AS new_customers,
    count(*) FILTER (kind = 'retained') AS retained_customers,
    count(*) FILTER (kind = 'returned') AS returned_customers,
    count(*) FILTER (kind = 'lapsed') AS lapsed_customers
FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM active)
LEFT JOIN moves USING (start)
GROUP BY ALL
