WITH yearly AS (
    SELECT
        year(day) AS year,
        category,
        product,
        sum(amount * 100)::HUGEINT AS total,
        sum(amount * 100) FILTER (price > 0 AND quantity > 0)::HUGEINT AS cents,
        sum(quantity) FILTER (price > 0 AND quantity > 0) AS units,
        sum(amount * 100) FILTER (price <= 0 OR quantity <= 0)::HUGEINT AS other
    FROM sales
    WHERE day IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        coalesce(b.year, a.year + 1)::INT AS year,
        coalesce(b.category, a.category) AS category,
        a.total AS earlier_total,
        b.total AS later_total,
        a.cents AS earlier,
        b.cents AS later,
        a.cents * (b.units - a.units) // a.units AS volume,
        coalesce(b.other, 0) - coalesce(a.other, 0) AS adjustment
    FROM yearly a FULL JOIN yearly b
        ON a.year + 1 = b.year
        AND a.category IS NOT DISTINCT FROM b.category
        AND a.product IS NOT DISTINCT FROM b.product
)
SELECT
    year,
    category,
    coalesce(sum(earlier_total), 0) / 100 AS prev_revenue,
    coalesce(sum(later - earlier - volume), 0) / 100 AS price_effect,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) / 100 AS new_products,
    coalesce(sum(-earlier) FILTER (later IS NULL), 0) / 100 AS dropped_products,
    sum(adjustment) / 100 AS adjustments,
    coalesce(sum(later_total), 0) / 100 AS revenue
FROM compared
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY year, category
