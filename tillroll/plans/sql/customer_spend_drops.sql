WITH monthly AS (
    SELECT customer_id, date_trunc('month', day) AS start, sum(amount) AS spend
    FROM purchases
    GROUP BY ALL
),
earlier AS (SELECT customer_id, start + INTERVAL 1 MONTH AS start, spend AS previous FROM monthly)
SELECT
    customer_id,
    year(start)::INT AS year,
    month(start)::INT AS month,
    coalesce(spend, 0)::DOUBLE AS monthly_spend,
    previous::DOUBLE AS prev_month_spend,
    (monthly_spend - prev_month_spend) / prev_month_spend * 100 AS growth_rate
FROM earlier LEFT JOIN monthly USING (customer_id, start)
WHERE previous > 0
    AND 2 * coalesce(spend, 0) <= previous
    AND start <= (SELECT max(day) FROM purchases)
