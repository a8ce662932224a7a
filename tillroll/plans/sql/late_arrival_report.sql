SELECT
    received_day,
    count(*) AS records,
    count(*) FILTER (day < received_day) AS late_records,
    max(received_day - day)::INT AS max_delay_days,
    coalesce(sum(amount) FILTER (day < date_trunc('month', received_day)), 0)::DOUBLE
        AS closed_month_revenue
FROM (SELECT *, received_at::DATE AS received_day FROM records)
WHERE day IS NOT NULL
GROUP BY received_day
