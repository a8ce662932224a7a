WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM purchases
),
visits AS (SELECT DISTINCT customer_id, day AS visit FROM purchases)
SELECT
    day,
    count(DISTINCT customer_id) FILTER (visit = day) AS active_1d,
    count(DISTINCT customer_id) FILTER (visit > day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM calendar LEFT JOIN visits ON visit BETWEEN day - 29 AND day
GROUP BY day
