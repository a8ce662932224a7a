SELECT
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
    count(*) AS total_transactions,
    count(DISTINCT [customer_id]) AS unique_customers,
    total_revenue / greatest(total_transactions, 1) AS avg_order_value
FROM sales
