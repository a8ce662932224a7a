SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY num_purchases) - 1) // count(*) OVER ())::INT
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT
        customer_id,
        (max(max(day)) OVER () - max(day))::INT AS recency_days,
        count(transaction_id) AS num_purchases,
        sum(amount)::DOUBLE AS total_spend
    FROM purchases
    GROUP BY customer_id
)
