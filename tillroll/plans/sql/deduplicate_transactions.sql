SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS id_conflict
FROM (SELECT *, count(*) AS copies FROM shop_transactions GROUP BY ALL)
