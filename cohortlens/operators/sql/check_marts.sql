-- uses: cohort_payback, survival_input
SELECT 'retention_in_range' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE retention_rate < 0 OR retention_rate > 1) AS violations FROM cohort_payback
UNION ALL SELECT 'cumulative_not_null', count(*),
       count(*) FILTER (WHERE cumulative_net_margin IS NULL OR cumulative_margin_ltv IS NULL) FROM cohort_payback
UNION ALL SELECT 'cohort_size_positive', count(*), count(*) FILTER (WHERE cohort_starting_customers <= 0) FROM cohort_payback
UNION ALL SELECT 'survival_bounds', count(*),
       count(*) FILTER (WHERE observed_duration_t < 0 OR event_churned_e NOT IN (0, 1)) FROM survival_input
