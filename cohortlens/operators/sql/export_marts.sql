-- uses: cohort_payback, survival_input, order_fact
SELECT 'mart_cohort_retention_payback' AS mart_name, count(*) AS rows_written FROM cohort_payback
UNION ALL SELECT 'mart_customer_survival_input', count(*) FROM survival_input
UNION ALL SELECT 'fact_order_transactions', count(*) FROM order_fact
