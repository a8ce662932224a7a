WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM transaction_changes)
),
versions AS (
    SELECT *, 0 AS step FROM shop_transactions
    UNION ALL BY NAME
    SELECT * FROM changes WHERE NOT cancelled
)
SELECT
    v.transaction_id, v.customer_id, v.product, v.category, v.price, v.quantity, v.date,
    v.change_id,
    v.changed_at AS valid_from,
    ending.changed_at AS valid_to,
    CASE ending.cancelled WHEN true THEN 'cancellation' WHEN false THEN 'correction' END AS ended_by
FROM versions v LEFT JOIN changes ending
    ON v.transaction_id = ending.transaction_id AND v.step + 1 = ending.step
