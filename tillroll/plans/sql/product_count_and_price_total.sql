SELECT product, count(*) AS count, sum(price::DECIMAL(18, 2))::DOUBLE AS total_price
FROM shop_transactions
GROUP BY product
