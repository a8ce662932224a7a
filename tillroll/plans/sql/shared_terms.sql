-- Terms that every definition in this folder may use.
WITH
-- The stored transactions with their exact amount and, if the date is a real one, their day.
sales AS (
    SELECT
        *,
        price::DECIMAL(18, 2) * quantity AS amount,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE)
        END AS day
    FROM shop_transactions
),
-- The sales with a known customer and day; an unknown amount counts as 0.
purchases AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount)
    FROM sales
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, day) AS basket, product
    FROM purchases
    WHERE product IS NOT NULL
),
-- Both directions of every pair of products that share a basket.
product_links AS (
    SELECT a.product, b.product AS partner, count(*) AS baskets
    FROM basket_items a JOIN basket_items b ON a.basket = b.basket AND a.product <> b.product
    GROUP BY ALL
),
readable_payloads AS (
    SELECT
        record_id,
        received_at,
        transaction_id,
        body ->> 'customer_id' AS customer_id,
        body ->> 'product' AS product,
        body ->> 'category' AS category,
        try_cast(body ->> 'price' AS DOUBLE) AS price,
        try_cast(body ->> 'quantity' AS BIGINT) AS quantity,
        body ->> 'date' AS date
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM transaction_feed)
    WHERE json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, 'price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(isfinite(price), true)
        AND (
            coalesce(json_type(body, 'quantity'), 'NULL') = 'NULL'
            OR json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT') AND quantity IS NOT NULL
        )
),
-- The readable feed records, with amount and day as in sales.
records AS (
    SELECT
        *,
        price::DECIMAL(18, 2) * quantity AS amount,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE)
        END AS day
    FROM readable_payloads
),
new_records AS (
    SELECT *
    FROM records ANTI JOIN shop_transactions USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id) = 1
),
deciding_changes AS (
    SELECT *
    FROM transaction_changes
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
words AS (
    SELECT file_name, trim(lower(piece), '.,') AS word
    FROM (
        SELECT file_name, unnest(regexp_extract_all(value, '[^\t-\r\x{85}\pZ]+')) AS piece
        FROM text_lines
    )
)
