SELECT
    year(day)::INT AS year,
    month(day)::INT AS month,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(transaction_id) AS transactions,
    count(DISTINCT customer_id) AS unique_customers,
    count(record_id) AS added_rows
FROM (FROM sales UNION ALL BY NAME FROM new_records)
WHERE day IS NOT NULL
GROUP BY ALL
