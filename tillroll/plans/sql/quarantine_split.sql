SELECT
    * EXCLUDE (amount, day),
    CASE
        WHEN price < 0 THEN 'negative_price'
        WHEN price IS NULL THEN 'missing_price'
        WHEN day IS NULL THEN 'bad_date'
    END AS reason
FROM sales
