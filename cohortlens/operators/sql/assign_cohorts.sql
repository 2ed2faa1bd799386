-- uses: stage_customers, stage_orders
SELECT c.customer_id, c.acquisition_channel_id,
       coalesce(c.acquisition_channel_id IN ('meta_ads', 'google_ads'), false) AS is_paid_acquisition,
       c.country_code, c.signup_timestamp, f.first_order_timestamp,
       CAST(date_trunc('month', f.first_order_timestamp) AS DATE) AS cohort_month
FROM stage_customers c
JOIN (SELECT customer_id, min(order_timestamp) AS first_order_timestamp
      FROM stage_orders GROUP BY customer_id) f
  ON c.customer_id = f.customer_id
