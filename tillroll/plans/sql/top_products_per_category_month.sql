SELECT
    year,
    month,
    category,
    (row_number() OVER (PARTITION BY year, month, category ORDER BY total DESC, product))::INT
        AS position,
    product,
    total::DOUBLE AS revenue,
    units_sold
FROM (
    SELECT
        year(day)::INT AS year,
        month(day)::INT AS month,
        category,
        product,
        coalesce(sum(amount), 0) AS total,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM sales
    WHERE product IS NOT NULL AND category IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
