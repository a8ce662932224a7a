WITH sent AS (
    SELECT record_id, transaction_id, (customer_id, product, category, price, quantity, date) AS sale
    FROM readable_payloads
),
stored AS (
    SELECT transaction_id, list((customer_id, product, category, price, quantity, date)) AS sales
    FROM shop_transactions
    GROUP BY ALL
),
firsts AS (
    SELECT transaction_id, min(record_id) AS record_id, arg_min(sale, record_id) AS sale
    FROM sent ANTI JOIN stored USING (transaction_id)
    GROUP BY transaction_id
)
SELECT
    feed.record_id,
    feed.transaction_id,
    CASE
        WHEN sent.record_id IS NULL THEN 'unreadable'
        WHEN feed.transaction_id IS NULL THEN 'no_id'
        WHEN list_contains(stored.sales, sent.sale) THEN 'replay'
        WHEN stored.transaction_id IS NOT NULL THEN 'stored_conflict'
        WHEN sent.record_id = firsts.record_id THEN 'new'
        WHEN sent.sale IS NOT DISTINCT FROM firsts.sale THEN 'resend'
        ELSE 'resend_conflict'
    END AS status,
    firsts.record_id AS first_record_id
FROM transaction_feed feed
LEFT JOIN sent ON feed.record_id = sent.record_id
LEFT JOIN stored ON sent.transaction_id = stored.transaction_id
LEFT JOIN firsts ON sent.transaction_id = firsts.transaction_id
