-- uses: order_fact
SELECT cohort_month, acquisition_channel_id, cohort_month_index,
       count(DISTINCT customer_id) AS active_retained_customers,
       count(*) AS total_orders,
       CAST(sum(gross_order_value) AS DECIMAL(22,2)) AS period_gross_revenue,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS period_discounts,
       CAST(sum(refund_amount) AS DECIMAL(22,2)) AS period_refunds,
       CAST(sum(cogs_amount) AS DECIMAL(22,2)) AS period_cogs,
       CAST(sum(net_order_revenue) AS DECIMAL(23,2)) AS period_net_revenue,
       CAST(sum(gross_contribution_margin) AS DECIMAL(24,2)) AS period_net_margin
FROM order_fact
GROUP BY cohort_month, acquisition_channel_id, cohort_month_index
