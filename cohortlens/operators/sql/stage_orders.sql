-- uses:
SELECT order_id, customer_id, order_timestamp,
       CAST(date_trunc('month', order_timestamp) AS DATE) AS order_month,
       CAST(CAST(gross_order_value AS VARCHAR) AS DECIMAL(12,2)) AS gross_order_value,
       CAST(CAST(discount_amount AS VARCHAR) AS DECIMAL(12,2)) AS discount_amount,
       CAST(CAST(cogs_amount AS VARCHAR) AS DECIMAL(12,2)) AS cogs_amount,
       CAST(CAST(refund_amount AS VARCHAR) AS DECIMAL(12,2)) AS refund_amount,
       lower(regexp_replace(order_status, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS order_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
  FROM raw_orders
  WHERE order_id IS NOT NULL
) r
WHERE rn = 1 AND gross_order_value > 0
