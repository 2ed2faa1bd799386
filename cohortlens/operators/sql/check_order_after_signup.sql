-- uses:
SELECT 'order_after_signup' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE o.order_timestamp < s.signup) AS violations
FROM raw_orders o
JOIN (SELECT customer_id, min(signup_timestamp) AS signup FROM raw_customers
      WHERE customer_id IS NOT NULL AND signup_timestamp IS NOT NULL GROUP BY customer_id) s
  ON o.customer_id = s.customer_id
