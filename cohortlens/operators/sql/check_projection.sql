-- uses: weibull_curves, dcf_ltv
SELECT 'survival_in_range' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE survival_probability_s_t < 0 OR survival_probability_s_t > 1
                           OR ci_lower_bound < 0 OR ci_lower_bound > 1
                           OR ci_upper_bound < 0 OR ci_upper_bound > 1) AS violations
FROM weibull_curves
UNION ALL
SELECT 'survival_non_increasing', count(*) FILTER (WHERE c.tenure_month_t >= 1),
       count(*) FILTER (WHERE c.tenure_month_t >= 1 AND c.survival_probability_s_t > p.survival_probability_s_t)
FROM weibull_curves c
LEFT JOIN weibull_curves p
  ON p.acquisition_channel_id = c.acquisition_channel_id AND p.tenure_month_t = c.tenure_month_t - 1
UNION ALL
SELECT 'dcf_within_nominal', count(*), count(*) FILTER (WHERE cumulative_dcf_ltv > cumulative_undiscounted_ltv)
FROM dcf_ltv
