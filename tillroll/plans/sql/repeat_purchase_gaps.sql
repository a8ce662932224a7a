SELECT
    customer_id,
    count(*) AS purchase_days,
    avg(gap) AS mean_gap_days,
    median(gap)::DOUBLE AS median_gap_days,
    max(gap)::INT AS max_gap_days
FROM (
    SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, day FROM purchases)
)
GROUP BY customer_id
HAVING count(*) >= 2
