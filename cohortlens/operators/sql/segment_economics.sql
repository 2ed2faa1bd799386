-- uses: order_fact, channel_cac
SELECT m.acquisition_channel_id,
       CAST(m.m0_sum AS DOUBLE) / m.m0_n AS m0,
       coalesce(CAST(m.rep_sum AS DOUBLE) / nullif(m.rep_n, 0), 0.0) AS aov_margin,
       CAST(k.spend AS DOUBLE) / k.acquired AS cac
FROM (
  SELECT acquisition_channel_id,
         sum(gross_contribution_margin) FILTER (WHERE customer_order_sequence = 1) AS m0_sum,
         count(gross_contribution_margin) FILTER (WHERE customer_order_sequence = 1) AS m0_n,
         sum(gross_contribution_margin) FILTER (WHERE customer_order_sequence > 1) AS rep_sum,
         count(gross_contribution_margin) FILTER (WHERE customer_order_sequence > 1) AS rep_n
  FROM order_fact GROUP BY acquisition_channel_id
) m
LEFT JOIN (
  SELECT acquisition_channel_id, sum(total_marketing_spend) AS spend, sum(acquired_customers_count) AS acquired
  FROM channel_cac GROUP BY acquisition_channel_id
) k ON m.acquisition_channel_id IS NOT DISTINCT FROM k.acquisition_channel_id
