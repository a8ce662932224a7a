SELECT
    *,
    lag(revenue) OVER (ORDER BY month) AS prev_month_revenue,
    (revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) * 100 AS growth_rate
FROM (
    SELECT
        month(day)::INT AS month,
        sum(amount)::DOUBLE AS revenue,
        count(transaction_id) AS transactions
    FROM sales
    WHERE day IS NOT NULL
    GROUP BY ALL
)
