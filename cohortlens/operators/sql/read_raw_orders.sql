-- uses:
SELECT order_id, customer_id, order_timestamp, gross_order_value, discount_amount, cogs_amount,
       refund_amount, order_status, ingested_at
FROM raw_orders
