SELECT product, sum(amount)::DOUBLE AS total_amount FROM sales WHERE price > 100 GROUP BY product
