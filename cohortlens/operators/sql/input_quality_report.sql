-- uses: check_unique_keys, check_foreign_key, check_order_bounds, check_order_after_signup
SELECT "check", table_name, rows_checked, violations FROM check_unique_keys
UNION ALL SELECT "check", 'raw_orders', rows_checked, violations FROM check_foreign_key
UNION ALL SELECT "check", 'raw_orders', rows_checked, violations FROM check_order_bounds
UNION ALL SELECT "check", 'raw_orders', rows_checked, violations FROM check_order_after_signup
UNION ALL SELECT 'customer_id_not_null', 'raw_customers', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM raw_customers
UNION ALL SELECT 'order_id_not_null', 'raw_orders', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL SELECT 'spend_month_not_null', 'raw_channel_spend', count(*), count(*) FILTER (WHERE spend_month IS NULL) FROM raw_channel_spend
UNION ALL SELECT 'spend_key_unique', 'raw_channel_spend', (SELECT count(*) FROM raw_channel_spend),
       (SELECT count(*) FROM (SELECT spend_month, lower(regexp_replace(acquisition_channel_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS c
                              FROM raw_channel_spend WHERE spend_month IS NOT NULL
                              GROUP BY spend_month, c HAVING count(*) > 1) d)
