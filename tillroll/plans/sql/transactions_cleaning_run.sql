WITH trimmed AS (
    SELECT
        * REPLACE (
            trim(customer_id, ' ') AS customer_id,
            trim(product, ' ') AS product,
            trim(category, ' ') AS category
        ),
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}|\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(date, ['%d/%m/%Y', '%Y%m%d', '%Y-%m-%d'])
        END AS day
    FROM shop_transactions
),
spellings AS (
    SELECT name, lower(value) AS folded, value AS usual
    FROM (UNPIVOT (SELECT customer_id, product, category FROM trimmed) ON COLUMNS(*))
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name, folded ORDER BY count(*) DESC, usual) = 1
),
respelled AS (
    SELECT
        transaction_id, c.usual AS customer_id, p.usual AS product, k.usual AS category, price,
        quantity, if(year(day) > 0, strftime(day, '%Y-%m-%d'), date) AS date,
        coalesce(year(day) > 0, false) AS dated
    FROM trimmed
    LEFT JOIN spellings c ON c.name = 'customer_id' AND c.folded = lower(customer_id)
    LEFT JOIN spellings p ON p.name = 'product' AND p.folded = lower(product)
    LEFT JOIN spellings k ON k.name = 'category' AND k.folded = lower(category)
),
usual_categories AS (
    SELECT product, category AS usual
    FROM respelled
    WHERE category <> ''
    GROUP BY product, category
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, usual) = 1
)
SELECT
    transaction_id, customer_id, product, coalesce(usual, category) AS category, price, quantity,
    date,
    count(*) AS copies,
    CASE
        WHEN price < 0 THEN 'negative_price'
        WHEN price IS NULL THEN 'missing_price'
        WHEN NOT dated THEN 'bad_date'
    END AS reason
FROM respelled LEFT JOIN usual_categories USING (product)
GROUP BY ALL
