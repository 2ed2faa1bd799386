-- uses: assign_cohorts, order_fact
SELECT c.customer_id, c.acquisition_channel_id, c.is_paid_acquisition, c.cohort_month,
       c.first_order_timestamp, f.last_order_timestamp, f.n AS lifetime_orders_count,
       CAST(f.margin AS DECIMAL(24,2)) AS lifetime_margin_total
FROM assign_cohorts c
JOIN (SELECT customer_id, max(order_timestamp) AS last_order_timestamp, count(*) AS n,
             sum(gross_contribution_margin) AS margin
      FROM order_fact GROUP BY customer_id) f
  ON c.customer_id = f.customer_id
