SELECT
    customer_id,
    spend::DOUBLE AS total_spend,
    row_number() OVER ranking AS position,
    (sum(spend) OVER ranking)::DOUBLE AS cumulative_spend,
    cumulative_spend / nullif(sum(spend) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, coalesce(sum(amount), 0) AS spend
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY spend DESC, customer_id)
