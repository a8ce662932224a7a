SELECT
    year(day)::INT AS year,
    month(day)::INT AS month,
    count(*) AS row_count,
    sum(amount)::DOUBLE AS revenue
FROM sales
GROUP BY ALL
