SELECT
    day,
    category,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales,
    count(transaction_id) AS num_transactions,
    count(DISTINCT customer_id) AS unique_customers
FROM records
WHERE day IS NOT NULL
GROUP BY ALL
