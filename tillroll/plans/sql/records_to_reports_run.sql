WITH report_rows AS (
    SELECT 'transactions' AS output, amount FROM records
    UNION ALL
    SELECT 'monthly_category_summary', sum(amount) FROM records GROUP BY month(day), category
    UNION ALL
    SELECT 'customer_month_over_month', sum(amount)
    FROM records
    WHERE price > 100 AND day IS NOT NULL
    GROUP BY customer_id, month(day)
    UNION ALL
    SELECT 'dashboard_kpis', sum(amount) FROM records
    UNION ALL
    (
        SELECT 'top_performers', sum(amount)
        FROM records
        GROUP BY product
        ORDER BY 2 DESC NULLS LAST
        LIMIT 5
    )
    UNION ALL
    SELECT 'monthly_trend', sum(amount) FROM records WHERE day IS NOT NULL GROUP BY month(day)
    UNION ALL
    SELECT 'customer_segments', sum(amount) FROM records GROUP BY customer_id
),
outputs AS (
    SELECT unnest([
        'transactions', 'monthly_category_summary', 'customer_month_over_month', 'dashboard_kpis',
        'top_performers', 'monthly_trend', 'customer_segments'
    ]) AS output
)
SELECT output, count(report_rows.output) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM outputs LEFT JOIN report_rows USING (output)
GROUP BY output
