WITH daily AS (
    SELECT category, day, sum(amount) AS total FROM sales WHERE day IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT category, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT DISTINCT category, min(day) OVER () AS first_day, max(day) OVER () AS last_day
        FROM daily
    )
),
gapless AS (
    SELECT category, day, coalesce(sum(total), 0) AS total
    FROM (FROM daily UNION ALL BY NAME FROM calendar)
    GROUP BY ALL
)
SELECT
    category,
    day,
    total::DOUBLE AS revenue,
    (avg(total) OVER (PARTITION BY category ORDER BY day ROWS 6 PRECEDING))::DOUBLE AS mean_7d,
    (sum(total) OVER (PARTITION BY category, year(day) ORDER BY day))::DOUBLE AS year_to_date
FROM gapless
