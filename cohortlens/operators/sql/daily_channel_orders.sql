-- uses: stage_orders, stage_customers
SELECT CAST(o.order_timestamp AS DATE) AS order_date, c.acquisition_channel_id,
       count(*) AS orders,
       CAST(sum(o.gross_order_value) AS DECIMAL(22,2)) AS gross,
       CAST(sum(o.gross_order_value - o.discount_amount - o.refund_amount - o.cogs_amount) AS DECIMAL(24,2)) AS margin
FROM stage_orders o
LEFT JOIN stage_customers c ON o.customer_id = c.customer_id
GROUP BY CAST(o.order_timestamp AS DATE), c.acquisition_channel_id
