-- uses: cohort_retention, cohort_activity
SELECT cohort_month, acquisition_channel_id, cohort_month_index, cohort_starting_customers,
       period_net_margin, cumulative_net_margin,
       -- running margin / cohort size rounded half away from zero to cents
       sign(cum_cents) * ((2 * abs(cum_cents) + cohort_starting_customers) // (2 * cohort_starting_customers)) / 100.0 AS cumulative_margin_ltv
FROM (
  SELECT *, CAST(cumulative_net_margin * 100 AS HUGEINT) AS cum_cents
  FROM (
    SELECT r.cohort_month, r.acquisition_channel_id, r.cohort_month_index, r.cohort_starting_customers,
           CAST(coalesce(a.period_net_margin, 0) AS DECIMAL(24,2)) AS period_net_margin,
           CAST(sum(coalesce(a.period_net_margin, 0)) OVER (
                PARTITION BY r.cohort_month, r.acquisition_channel_id ORDER BY r.cohort_month_index
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(34,2)) AS cumulative_net_margin
    FROM cohort_retention r
    JOIN cohort_activity a
      ON r.cohort_month = a.cohort_month
     AND r.acquisition_channel_id IS NOT DISTINCT FROM a.acquisition_channel_id
     AND r.cohort_month_index = a.cohort_month_index
  ) w
) c
