SELECT
    product,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DOUBLE AS revenue,
    (sum(quantity) * unit_cost)::DOUBLE AS cost_of_goods,
    sum(amount - quantity * unit_cost)::DOUBLE AS profit,
    profit / nullif(revenue, 0) * 100 AS margin_pct,
    count(*) FILTER (price < unit_cost) AS below_cost_rows
FROM (SELECT *, coalesce(cost, 0) AS unit_cost FROM sales LEFT JOIN product_costs USING (product))
WHERE amount IS NOT NULL
GROUP BY product, unit_cost
