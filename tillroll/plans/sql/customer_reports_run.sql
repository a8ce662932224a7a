SELECT 'cohort_retention' AS report, count(*) AS row_count FROM ($cohort_retention)
UNION ALL SELECT 'monthly_customer_flow', count(*) FROM ($monthly_customer_flow)
UNION ALL SELECT 'customer_spend_drops', count(*) FROM ($customer_spend_drops)
UNION ALL SELECT 'repeat_purchase_gaps', count(*) FROM ($repeat_purchase_gaps)
UNION ALL SELECT 'rolling_active_customers', count(*) FROM ($rolling_active_customers)
UNION ALL SELECT 'segment_history', count(*) FROM ($segment_history)
UNION ALL SELECT 'segment_migration', count(*) FROM ($segment_migration)
UNION ALL SELECT 'customer_rfm_scores', count(*) FROM ($customer_rfm_scores)
