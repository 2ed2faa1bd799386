-- uses:
SELECT 'unique_customer_id' AS "check", 'raw_customers' AS table_name,
       (SELECT count(*) FROM raw_customers) AS rows_checked,
       (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING count(*) > 1) d) AS violations
UNION ALL
SELECT 'unique_order_id', 'raw_orders',
       (SELECT count(*) FROM raw_orders),
       (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING count(*) > 1) d)
