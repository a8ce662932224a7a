WITH received AS (
    SELECT transaction_id, customer_id, amount, day FROM sales
    UNION ALL
    SELECT transaction_id, customer_id, amount, day FROM new_records
),
merged AS (
    SELECT * FROM received ANTI JOIN transaction_changes USING (transaction_id)
    UNION ALL
    SELECT
        transaction_id,
        customer_id,
        price::DECIMAL(18, 2) * quantity,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE)
        END
    FROM deciding_changes
    WHERE NOT cancelled
)
SELECT
    year(day)::INT AS year,
    month(day)::INT AS month,
    count(*) AS row_count,
    count(transaction_id) AS transactions,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM merged
GROUP BY ALL
