-- uses: order_fact
SELECT order_month, acquisition_channel_id,
       count(*) AS orders,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT CASE WHEN customer_order_sequence = 1 THEN customer_id END) AS new_buyers,
       CAST(sum(gross_order_value) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS discounts,
       CAST(sum(refund_amount) AS DECIMAL(22,2)) AS refunds,
       CAST(sum(cogs_amount) AS DECIMAL(22,2)) AS cogs,
       CAST(sum(net_order_revenue) AS DECIMAL(23,2)) AS net_revenue,
       CAST(sum(gross_contribution_margin) AS DECIMAL(24,2)) AS contribution_margin
FROM order_fact
GROUP BY order_month, acquisition_channel_id
