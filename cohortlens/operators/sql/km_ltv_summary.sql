-- uses: empirical_dcf_ltv, segment_economics
SELECT acquisition_channel_id, cac, payback_month, nominal_ltv_24, dcf_ltv_24,
       nominal_ltv_24 - dcf_ltv_24 AS dcf_gap,
       CASE WHEN cac > 0 THEN dcf_ltv_24 / cac END AS dcf_ltv_to_cac,
       CASE WHEN cac = 0 THEN 'Organic / Pure Profit' WHEN dcf_ltv_24 < cac THEN 'Unrecovered Capital'
            WHEN dcf_ltv_24 < 2 * cac THEN 'Breakeven / Recovered' ELSE 'Profitable Compounding' END AS portfolio_status
FROM (
  SELECT e.acquisition_channel_id, max(coalesce(s.cac, 0.0)) AS cac,
         CAST(min(CASE WHEN coalesce(s.cac, 0.0) <= 0 OR e.cumulative_dcf_ltv >= coalesce(s.cac, 0.0) THEN e.forecast_month_t END) AS INTEGER) AS payback_month,
         max(CASE WHEN e.forecast_month_t = 24 THEN e.cumulative_undiscounted_ltv END) AS nominal_ltv_24,
         max(CASE WHEN e.forecast_month_t = 24 THEN e.cumulative_dcf_ltv END) AS dcf_ltv_24
  FROM empirical_dcf_ltv e
  LEFT JOIN segment_economics s ON s.acquisition_channel_id IS NOT DISTINCT FROM e.acquisition_channel_id
  GROUP BY e.acquisition_channel_id
) a
