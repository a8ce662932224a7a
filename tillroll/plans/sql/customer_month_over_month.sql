SELECT *, lag(monthly_spend) OVER (PARTITION BY customer_id ORDER BY month) AS prev_month_spend
FROM (
    SELECT customer_id, month(day)::INT AS month, sum(amount)::DOUBLE AS monthly_spend
    FROM sales
    WHERE price > 100 AND day IS NOT NULL
    GROUP BY ALL
)
