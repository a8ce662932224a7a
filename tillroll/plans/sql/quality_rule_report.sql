SELECT rule, processed, failed
FROM (
    SELECT
        count(*) AS processed,
        count(*) FILTER (price < 0) AS negative_price,
        count(*) FILTER (price IS NULL) AS missing_price,
        count(*) FILTER (coalesce(quantity, 0) NOT BETWEEN 1 AND 5) AS bad_quantity,
        count(*) FILTER (day IS NULL) AS bad_date,
        count(*) FILTER (transaction_id IS NULL) AS missing_id,
        count(*) FILTER (id_uses > 1) AS repeated_id,
        count(*) FILTER (NOT regexp_full_match(coalesce(customer_id, ''), 'CUST[0-9]{4,}'))
            AS bad_customer,
        count(*) FILTER (cost IS NULL) AS unknown_product
    FROM (
        SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS id_uses
        FROM sales LEFT JOIN product_costs USING (product)
    )
) UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (processed))))
