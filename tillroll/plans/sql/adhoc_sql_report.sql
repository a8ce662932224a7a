SELECT quarter(day)::INT AS quarter, category, count(*) AS row_count, sum(amount)::DOUBLE AS revenue
FROM sales
GROUP BY ALL
