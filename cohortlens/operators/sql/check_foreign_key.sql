-- uses:
SELECT 'orders_customer_fk' AS "check",
       (SELECT count(*) FROM raw_orders WHERE customer_id IS NOT NULL) AS rows_checked,
       (SELECT count(DISTINCT o.customer_id) FROM raw_orders o
        WHERE o.customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)) AS violations
