-- uses: order_fact
SELECT * FROM (
WITH firsts AS (
  SELECT customer_id, acquisition_channel_id, min(order_timestamp) AS first_order,
         min(CASE WHEN customer_order_sequence = 2 THEN order_timestamp END) AS second_order
  FROM order_fact
  WHERE order_timestamp <= TIMESTAMP '2025-12-31 23:59:59' AND customer_order_sequence <= 2
  GROUP BY customer_id, acquisition_channel_id
),
days AS (
  SELECT acquisition_channel_id, second_order IS NOT NULL AS converted,
         (epoch_us(coalesce(second_order, TIMESTAMP '2025-12-31 23:59:59')) - epoch_us(first_order)) // 86400000000 AS d
  FROM firsts
),
cells AS (
  SELECT e.acquisition_channel_id, e.d, e.second_orders,
         (SELECT count(*) FROM days a WHERE a.acquisition_channel_id IS NOT DISTINCT FROM e.acquisition_channel_id AND a.d >= e.d) AS at_risk
  FROM (SELECT acquisition_channel_id, d, count(*) AS second_orders FROM days WHERE converted GROUP BY acquisition_channel_id, d) e
)
SELECT acquisition_channel_id, d AS days_since_first_order, at_risk, second_orders,
       1 - product(1 - second_orders / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY acquisition_channel_id ORDER BY d) AS converted_share
FROM cells
) t
