-- uses: order_fact
SELECT cohort_month, acquisition_channel_id, customers, repeat_customers,
       ((2 * CAST(repeat_customers AS HUGEINT) * 10000 + customers) // (2 * customers)) / 10000.0 AS repeat_rate,
       CAST(orders AS DOUBLE) / customers AS mean_orders
FROM (
  SELECT cohort_month, acquisition_channel_id, count(*) AS customers,
         count(*) FILTER (WHERE n >= 2) AS repeat_customers, sum(n) AS orders
  FROM (SELECT cohort_month, acquisition_channel_id, customer_id, count(*) AS n
        FROM order_fact GROUP BY cohort_month, acquisition_channel_id, customer_id) c
  GROUP BY cohort_month, acquisition_channel_id
) s
