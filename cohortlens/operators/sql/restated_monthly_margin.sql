WITH closes AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE) AS close_month
  FROM raw_orders
),
known AS (
  SELECT c.close_month, o.*
  FROM closes c JOIN raw_orders o ON o.ingested_at < c.close_month + INTERVAL 1 MONTH
  WHERE o.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.close_month, o.order_id ORDER BY o.ingested_at DESC) = 1
),
staged AS (
  SELECT close_month, CAST(date_trunc('month', order_timestamp) AS DATE) AS order_month,
         CAST(gross_order_value AS DECIMAL(12,2)) AS gross, CAST(discount_amount AS DECIMAL(12,2)) AS discount,
         CAST(cogs_amount AS DECIMAL(12,2)) AS cogs, CAST(refund_amount AS DECIMAL(12,2)) AS refund
  FROM known WHERE gross_order_value > 0
),
sums AS (
  SELECT order_month, close_month, count(*) AS orders, coalesce(sum(refund), 0) AS refunds,
         coalesce(sum(gross - discount - refund - cogs), 0) AS contribution_margin
  FROM staged GROUP BY order_month, close_month
)
SELECT *, contribution_margin - lag(contribution_margin, 1, contribution_margin) OVER (PARTITION BY order_month ORDER BY close_month) AS restatement
FROM sums
