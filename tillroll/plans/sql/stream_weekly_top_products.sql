SELECT
    last_day,
    (row_number() OVER (PARTITION BY last_day ORDER BY total DESC, product))::INT AS position,
    product,
    total::DOUBLE AS revenue
FROM (
    SELECT last_day, product, coalesce(sum(amount), 0) AS total
    FROM (SELECT *, received_at::DATE + unnest(range(7))::INT AS last_day FROM records)
    WHERE product IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
