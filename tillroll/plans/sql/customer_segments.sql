SELECT
    customer_id,
    sum(amount)::DOUBLE AS total_spend,
    count(transaction_id) AS num_purchases,
    avg(amount)::DOUBLE AS avg_purchase_value,
    CASE
        WHEN sum(amount) > 10000 THEN 'High Value'
        WHEN sum(amount) > 5000 THEN 'Medium Value'
        ELSE 'Low Value'
    END AS segment
FROM sales
GROUP BY customer_id
