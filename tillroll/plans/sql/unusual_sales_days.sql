WITH daily AS (
    SELECT category, day, sum(amount) AS total FROM sales WHERE day IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT category, day + 7 * weeks::INT AS day, min(total) AS lowest, max(total) AS highest
    FROM (SELECT *, unnest(range(1, 9)) AS weeks FROM daily WHERE total > 0)
    GROUP BY 1, 2
    HAVING count(*) = 8
)
SELECT
    u.category,
    u.day,
    coalesce(total, 0)::DOUBLE AS revenue,
    lowest::DOUBLE AS usual_low,
    highest::DOUBLE AS usual_high,
    CASE WHEN total > highest THEN 'high' ELSE 'low' END AS direction
FROM usual u LEFT JOIN daily d ON u.category IS NOT DISTINCT FROM d.category AND u.day = d.day
WHERE u.day <= (SELECT max(day) FROM daily)
    AND (total > 2 * highest OR 2 * coalesce(total, 0) < lowest)
