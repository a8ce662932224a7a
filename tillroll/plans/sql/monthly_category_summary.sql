SELECT
    month(day)::INT AS month,
    category,
    sum(amount)::DOUBLE AS total_sales,
    count(transaction_id) AS num_transactions,
    count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY ALL
