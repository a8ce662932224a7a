WITH days AS (
    SELECT
        customer_id,
        day,
        sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY day) AS spend,
        CASE
            WHEN spend > 10000 THEN 'High Value'
            WHEN spend > 5000 THEN 'Medium Value'
            ELSE 'Low Value'
        END AS segment
    FROM purchases
    GROUP BY customer_id, day
),
starts AS (
    FROM days
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT
    customer_id,
    day AS valid_from,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to,
    segment,
    spend::DOUBLE AS spend_to_date
FROM starts
