SELECT
    count(*) AS processed,
    count(*) FILTER (price < 0) AS errors,
    count(*) FILTER (price IS NULL) AS missing_price
FROM shop_transactions
