-- uses: stage_customers, stage_orders, stage_channel_spend, assign_cohorts, order_fact, channel_cac, cohort_payback, survival_input
SELECT 'stg_customers' AS view_name, count(*) AS row_count FROM stage_customers
UNION ALL SELECT 'stg_orders', count(*) FROM stage_orders
UNION ALL SELECT 'stg_channel_spend', count(*) FROM stage_channel_spend
UNION ALL SELECT 'int_customer_cohort_assignments', count(*) FROM assign_cohorts
UNION ALL SELECT 'int_order_transactions_sequenced', count(*) FROM order_fact
UNION ALL SELECT 'int_monthly_channel_cac', count(*) FROM channel_cac
UNION ALL SELECT 'mart_cohort_retention_payback', count(*) FROM cohort_payback
UNION ALL SELECT 'mart_customer_survival_input', count(*) FROM survival_input
