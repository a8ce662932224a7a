SELECT count(*) AS n FROM sales WHERE category = 'Electronics' AND day >= DATE '2023-06-01'
