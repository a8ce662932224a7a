SELECT
    column_name,
    value,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM shop_transactions) AS share,
    count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM (
    SELECT
        unnest(['customer_id', 'product', 'category', 'date']) AS column_name,
        unnest([customer_id, product, category, date]) AS value
    FROM shop_transactions
)
GROUP BY column_name, value
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST) <= 10
