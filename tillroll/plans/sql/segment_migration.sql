WITH yearly AS (
    SELECT
        customer_id,
        year(day)::INT AS year,
        CASE
            WHEN sum(amount) > 10000 THEN 'High Value'
            WHEN sum(amount) > 5000 THEN 'Medium Value'
            ELSE 'Low Value'
        END AS segment
    FROM purchases
    GROUP BY ALL
)
SELECT
    from_year,
    coalesce(earlier.segment, 'Inactive') AS from_segment,
    coalesce(later.segment, 'Inactive') AS to_segment,
    count(*) AS customers
FROM (SELECT customer_id, year AS from_year, segment FROM yearly) earlier
FULL JOIN (SELECT customer_id, year - 1 AS from_year, segment FROM yearly) later
    USING (customer_id, from_year)
WHERE from_year >= (SELECT min(year) FROM yearly) AND from_year < (SELECT max(year) FROM yearly)
GROUP BY ALL
