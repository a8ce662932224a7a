SELECT
    'kpis' AS report,
    NULL::VARCHAR AS item,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(*) AS tally,
    revenue / greatest(tally, 1) AS ratio,
    NULL::VARCHAR AS segment
FROM sales
UNION ALL
(
    SELECT 'top_products', product, sum(amount)::DOUBLE, sum(quantity)::BIGINT, NULL, NULL
    FROM sales
    GROUP BY product
    ORDER BY sum(amount) DESC NULLS LAST, product NULLS LAST
    LIMIT 5
)
UNION ALL
SELECT
    'monthly_sales',
    month(day)::VARCHAR,
    sum(amount)::DOUBLE,
    count(transaction_id),
    (sum(amount)::DOUBLE / nullif(lag(sum(amount)) OVER (ORDER BY month(day)), 0) - 1) * 100,
    NULL
FROM sales
WHERE day IS NOT NULL
GROUP BY month(day)
UNION ALL
SELECT
    'customer_segments',
    customer_id,
    sum(amount)::DOUBLE,
    count(transaction_id),
    avg(amount)::DOUBLE,
    CASE
        WHEN sum(amount) > 10000 THEN 'High Value'
        WHEN sum(amount) > 5000 THEN 'Medium Value'
        ELSE 'Low Value'
    END
FROM sales
GROUP BY customer_id
