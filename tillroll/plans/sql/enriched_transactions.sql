SELECT
    * EXCLUDE (amount, day),
    amount::DOUBLE AS total_amount,
    month(day)::INT AS month,
    quarter(day)::INT AS quarter
FROM sales
