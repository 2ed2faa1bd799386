-- uses:
SELECT 'gross_positive' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(gross_order_value > 0, false)) AS violations FROM raw_orders
UNION ALL SELECT 'discount_non_negative', count(*), count(*) FILTER (WHERE NOT coalesce(discount_amount >= 0, false)) FROM raw_orders
UNION ALL SELECT 'discount_within_gross', count(*), count(*) FILTER (WHERE NOT coalesce(discount_amount <= gross_order_value, false)) FROM raw_orders
UNION ALL SELECT 'refund_within_gross', count(*), count(*) FILTER (WHERE NOT coalesce(refund_amount <= gross_order_value, false)) FROM raw_orders
UNION ALL SELECT 'cogs_non_negative', count(*), count(*) FILTER (WHERE NOT coalesce(cogs_amount >= 0, false)) FROM raw_orders
