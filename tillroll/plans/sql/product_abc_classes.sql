WITH products AS (
    SELECT product, coalesce(sum(amount), 0) AS total, greatest(total, 0) AS weight
    FROM sales
    WHERE product IS NOT NULL
    GROUP BY product
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS position,
        sum(weight) OVER best_first AS through,
        sum(weight) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY total DESC, product)
)
SELECT
    product,
    total::DOUBLE AS revenue,
    position,
    through / nullif(overall, 0) AS cumulative_share,
    CASE
        WHEN 100 * (through - weight) < 80 * overall THEN 'A'
        WHEN 100 * (through - weight) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
