WITH months AS (
    SELECT
        year(day)::INT AS year,
        month(day)::INT AS month,
        sum(amount)::DOUBLE AS revenue,
        count(transaction_id) AS transactions
    FROM sales
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.*,
    lag(now.revenue) OVER (ORDER BY now.year, now.month) AS prev_month_revenue,
    (now.revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) * 100 AS growth_rate,
    earlier.revenue AS prev_year_revenue,
    (now.revenue - earlier.revenue) / nullif(earlier.revenue, 0) * 100 AS yearly_growth_rate
FROM months now
LEFT JOIN months earlier ON earlier.year = now.year - 1 AND earlier.month = now.month
