-- uses: stage_orders
SELECT CAST(d AS DATE) AS date_key, strftime(d, '%B') AS month_name, month(d) AS month_number,
       quarter(d) AS quarter, year(d) AS year
FROM (
  SELECT unnest(generate_series(CAST(min(order_timestamp) AS DATE), CAST(max(order_timestamp) AS DATE), INTERVAL 1 DAY)) AS d
  FROM stage_orders
) days
