-- uses: order_fact
SELECT order_id, customer_id, cohort_month, order_month, order_timestamp, cohort_month_index,
       customer_order_sequence, days_since_prior_order
FROM order_fact
