-- uses: order_fact, km_curves_unrounded
SELECT acquisition_channel_id, forecast_month_t, mean_margin, survival, discount_factor,
       mean_margin * survival * discount_factor AS discounted_period_margin,
       sum(mean_margin * survival) OVER w AS cumulative_undiscounted_ltv,
       sum(mean_margin * survival * discount_factor) OVER w AS cumulative_dcf_ltv
FROM (
  SELECT k.acquisition_channel_id, k.tenure_month_t AS forecast_month_t,
         coalesce(CAST(c.margin AS DOUBLE) / c.buyers, 0.0) AS mean_margin,
         k.survival_probability_s_t AS survival,
         1.0::DOUBLE / pow(1.0::DOUBLE + (pow(1.12::DOUBLE, 1.0::DOUBLE / 12.0::DOUBLE) - 1.0::DOUBLE), CAST(k.tenure_month_t AS DOUBLE)) AS discount_factor
  FROM km_curves_unrounded k
  LEFT JOIN (
    SELECT acquisition_channel_id, cohort_month_index, sum(gross_contribution_margin) AS margin,
           count(DISTINCT customer_id) AS buyers
    FROM order_fact GROUP BY acquisition_channel_id, cohort_month_index
  ) c ON c.acquisition_channel_id IS NOT DISTINCT FROM k.acquisition_channel_id AND c.cohort_month_index = k.tenure_month_t
) r
WINDOW w AS (PARTITION BY acquisition_channel_id ORDER BY forecast_month_t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
