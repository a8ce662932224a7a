WITH entries AS (
    SELECT day, amount, 'stored' AS kind FROM sales
    UNION ALL
    SELECT day, -amount, 'removed' FROM sales SEMI JOIN transaction_changes USING (transaction_id)
    UNION ALL
    SELECT
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE)
        END,
        price::DECIMAL(18, 2) * quantity,
        'added'
    FROM deciding_changes
    WHERE NOT cancelled
)
SELECT
    year(day)::INT AS year,
    month(day)::INT AS month,
    coalesce(sum(amount) FILTER (kind = 'stored'), 0)::DOUBLE AS stored_revenue,
    count(*) FILTER (kind = 'removed') AS removed_rows,
    count(*) FILTER (kind = 'added') AS added_rows,
    coalesce(sum(amount) FILTER (kind <> 'stored'), 0)::DOUBLE AS adjustment,
    coalesce(sum(amount), 0)::DOUBLE AS restated_revenue
FROM entries
GROUP BY ALL
