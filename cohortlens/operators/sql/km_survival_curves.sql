-- uses: km_curves_unrounded
SELECT acquisition_channel_id, tenure_month_t,
       round(survival_probability_s_t, 4) AS survival_probability_s_t,
       round(ci_lower_bound, 4) AS ci_lower_bound,
       round(ci_upper_bound, 4) AS ci_upper_bound
FROM km_curves_unrounded
