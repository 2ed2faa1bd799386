-- uses: stage_orders
SELECT order_id, gross_order_value, discount_amount, refund_amount, cogs_amount,
       CAST(gross_order_value - discount_amount - refund_amount AS DECIMAL(13,2)) AS net_order_revenue,
       CAST(gross_order_value - discount_amount - refund_amount - cogs_amount AS DECIMAL(14,2)) AS gross_contribution_margin
FROM stage_orders
