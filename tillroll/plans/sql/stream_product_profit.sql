SELECT
    product,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DOUBLE AS revenue,
    sum(amount - coalesce(cost, 0) * quantity)::DOUBLE AS profit
FROM records LEFT JOIN product_costs USING (product)
WHERE amount IS NOT NULL
GROUP BY product
