-- uses:
SELECT order_id, customer_id, order_timestamp, gross_order_value, discount_amount, cogs_amount,
       refund_amount, order_status, ingested_at, reject_reason
FROM (
  SELECT r.*,
         CASE WHEN r.order_id IS NULL THEN 'null_order_id'
              WHEN r.ingested_at < l.latest THEN 'superseded'
              WHEN r.gross_order_value IS NULL OR r.gross_order_value <= 0 THEN 'bad_gross'
              WHEN c.customer_id IS NULL THEN 'unknown_customer'
              WHEN r.discount_amount IS NULL OR r.refund_amount IS NULL OR r.cogs_amount IS NULL
                OR r.discount_amount < 0 OR r.discount_amount > r.gross_order_value
                OR r.refund_amount > r.gross_order_value OR r.cogs_amount < 0 THEN 'amount_out_of_bounds'
              WHEN r.order_timestamp < c.signup THEN 'before_signup'
         END AS reject_reason
  FROM (SELECT DISTINCT * FROM raw_orders) r
  LEFT JOIN (SELECT order_id, max(ingested_at) AS latest FROM raw_orders
             WHERE order_id IS NOT NULL GROUP BY order_id) l ON r.order_id = l.order_id
  LEFT JOIN (SELECT customer_id, min(signup_timestamp) AS signup FROM raw_customers
             WHERE customer_id IS NOT NULL GROUP BY customer_id) c ON r.customer_id = c.customer_id
) t
WHERE reject_reason IS NOT NULL
