-- uses: order_fact, calendar_dimension
SELECT f.order_id, f.customer_id, f.acquisition_channel_id, a.channel_name, a.channel_type,
       CAST(f.order_timestamp AS DATE) AS order_date, c.month_name, c.quarter, c.year,
       f.gross_contribution_margin
FROM order_fact f
LEFT JOIN acquisition_channels a ON f.acquisition_channel_id = a.acquisition_channel_id
LEFT JOIN calendar_dimension c ON CAST(f.order_timestamp AS DATE) = c.date_key
