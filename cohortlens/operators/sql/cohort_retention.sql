-- uses: assign_cohorts, cohort_activity
SELECT a.cohort_month, a.acquisition_channel_id, a.cohort_month_index,
       s.n AS cohort_starting_customers, a.active_retained_customers,
       -- buyers / cohort size rounded half away from zero to 4 places
       ((2 * CAST(a.active_retained_customers AS HUGEINT) * 10000 + s.n) // (2 * s.n)) / 10000.0 AS retention_rate
FROM cohort_activity a
JOIN (SELECT cohort_month, acquisition_channel_id, count(DISTINCT customer_id) AS n
      FROM assign_cohorts GROUP BY cohort_month, acquisition_channel_id) s
  ON a.cohort_month = s.cohort_month
 AND a.acquisition_channel_id IS NOT DISTINCT FROM s.acquisition_channel_id
