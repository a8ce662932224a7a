WITH cells AS (
    SELECT column_name, old_value, trim(old_value, ' ') AS trimmed
    FROM (
        UNPIVOT (SELECT customer_id, product, category, date FROM shop_transactions)
        ON COLUMNS(*) INTO NAME column_name VALUE old_value
    )
),
spellings AS (
    SELECT column_name, lower(trimmed) AS folded, trimmed AS usual
    FROM cells
    GROUP BY column_name, trimmed
    QUALIFY row_number() OVER (PARTITION BY column_name, folded ORDER BY count(*) DESC, usual) = 1
),
rewritten AS (
    SELECT
        column_name,
        old_value,
        CASE
            WHEN column_name = 'customer_id' THEN nullif(upper(trimmed), '')
            WHEN column_name <> 'date' THEN nullif(usual, '')
            WHEN regexp_full_match(old_value, '\d\d/\d\d/\d{4}|\d{8}') AND year(day) > 0
                THEN strftime(day, '%Y-%m-%d')
            ELSE old_value
        END AS new_value
    FROM (
        SELECT *, lower(trimmed) AS folded, try_strptime(old_value, ['%d/%m/%Y', '%Y%m%d']) AS day
        FROM cells
    ) JOIN spellings USING (column_name, folded)
)
SELECT column_name, old_value, new_value, count(*) AS row_count
FROM rewritten
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
