WITH members AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM purchases
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM members GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, day)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / min(size) AS retention,
    sum(amount)::DOUBLE AS revenue
FROM members JOIN cohorts USING (cohort_month)
GROUP BY ALL
