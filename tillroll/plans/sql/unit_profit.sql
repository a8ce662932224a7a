SELECT transaction_id, product, price, (price::DECIMAL(18, 2) - coalesce(cost, 0))::DOUBLE AS profit
FROM shop_transactions LEFT JOIN product_costs USING (product)
