SELECT
    shop_transactions.*,
    CASE
        WHEN price < cost THEN 'loss'
        WHEN 4 * price < 5.0 * cost THEN 'thin'
        WHEN price >= cost THEN 'healthy'
        ELSE 'unknown'
    END AS margin_band
FROM shop_transactions LEFT JOIN product_costs USING (product)
