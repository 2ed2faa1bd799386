-- uses: cohort_retention, cumulative_ltv, channel_cac
SELECT cohort_month, acquisition_channel_id, cohort_month_index, cohort_starting_customers,
       active_retained_customers, retention_rate, period_net_margin, cumulative_net_margin,
       cac_cents / 100.0 AS channel_cac, cumulative_margin_ltv,
       CAST(CAST(cumulative_net_margin * 100 AS HUGEINT) - cohort_starting_customers * cac_cents AS DOUBLE) / 100.0 AS net_capital_recovery_dollars,
       -- LTV / CAC rounded half away from zero to 2 places, both in cents
       CASE WHEN cac_cents > 0
            THEN sign(ltv_cents) * ((2 * abs(ltv_cents) * 100 + cac_cents) // (2 * cac_cents)) / 100.0 END AS cumulative_ltv_to_cac_ratio,
       CASE WHEN cac_cents = 0 THEN 'Organic / Pure Profit'
            WHEN ltv_cents < cac_cents THEN 'Unrecovered Capital'
            WHEN ltv_cents < 2 * cac_cents THEN 'Breakeven / Recovered'
            ELSE 'Profitable Compounding' END AS payback_status
FROM (
  SELECT r.*, l.period_net_margin, l.cumulative_net_margin, l.cumulative_margin_ltv,
         CAST(round(coalesce(k.channel_cac, 0) * 100) AS HUGEINT) AS cac_cents,
         CAST(round(l.cumulative_margin_ltv * 100) AS HUGEINT) AS ltv_cents
  FROM cohort_retention r
  JOIN cumulative_ltv l
    ON r.cohort_month = l.cohort_month
   AND r.acquisition_channel_id IS NOT DISTINCT FROM l.acquisition_channel_id
   AND r.cohort_month_index = l.cohort_month_index
  LEFT JOIN channel_cac k
    ON r.cohort_month = k.cohort_month
   AND r.acquisition_channel_id IS NOT DISTINCT FROM k.acquisition_channel_id
) t
