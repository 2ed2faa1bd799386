-- uses: cohort_payback
SELECT cohort_month, acquisition_channel_id,
       max(cohort_starting_customers) AS cohort_starting_customers,
       max(channel_cac) AS channel_cac,
       min(CASE WHEN channel_cac <= 0 OR cumulative_margin_ltv >= channel_cac THEN cohort_month_index END) AS payback_month_index,
       arg_max(cumulative_margin_ltv, cohort_month_index) AS latest_margin_ltv,
       count(*) AS months_observed
FROM cohort_payback
GROUP BY cohort_month, acquisition_channel_id
