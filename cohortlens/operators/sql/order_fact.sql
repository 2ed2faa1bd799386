-- uses: stage_orders, assign_cohorts
SELECT o.order_id, o.customer_id, c.cohort_month, o.order_month, c.acquisition_channel_id,
       c.is_paid_acquisition, o.order_timestamp,
       CAST(12 * (year(o.order_month) - year(c.cohort_month)) + month(o.order_month) - month(c.cohort_month) AS INTEGER) AS cohort_month_index,
       CAST(row_number() OVER w AS BIGINT) AS customer_order_sequence,
       CAST(coalesce((epoch_us(o.order_timestamp) - epoch_us(lag(o.order_timestamp) OVER w)) // 86400000000, 0) AS BIGINT) AS days_since_prior_order,
       o.gross_order_value, o.discount_amount, o.refund_amount, o.cogs_amount,
       CAST(o.gross_order_value - o.discount_amount - o.refund_amount AS DECIMAL(13,2)) AS net_order_revenue,
       CAST(o.gross_order_value - o.discount_amount - o.refund_amount - o.cogs_amount AS DECIMAL(14,2)) AS gross_contribution_margin
FROM stage_orders o
JOIN assign_cohorts c ON o.customer_id = c.customer_id
WINDOW w AS (PARTITION BY o.customer_id ORDER BY o.order_timestamp, o.order_id)
