SELECT
    CASE grouping(year, quarter, category)
        WHEN 0 THEN 'category'
        WHEN 1 THEN 'quarter'
        WHEN 3 THEN 'year'
        ELSE 'all'
    END AS level,
    year,
    quarter,
    category,
    sum(amount)::DOUBLE AS total_sales,
    count(transaction_id) AS num_transactions,
    count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, year(day)::INT AS year, quarter(day)::INT AS quarter FROM sales)
WHERE day IS NOT NULL
GROUP BY ROLLUP (year, quarter, category)
