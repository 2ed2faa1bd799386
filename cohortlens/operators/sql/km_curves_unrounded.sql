-- uses: kaplan_meier
SELECT c.acquisition_channel_id, CAST(g.t AS INTEGER) AS tenure_month_t,
       coalesce(arg_max(k.survival, k.duration_t), 1.0) AS survival_probability_s_t,
       coalesce(arg_max(k.ci_lower, k.duration_t), 1.0) AS ci_lower_bound,
       coalesce(arg_max(k.ci_upper, k.duration_t), 1.0) AS ci_upper_bound
FROM (SELECT DISTINCT acquisition_channel_id FROM kaplan_meier) c
CROSS JOIN range(0, 25) g(t)
LEFT JOIN kaplan_meier k
  ON k.acquisition_channel_id IS NOT DISTINCT FROM c.acquisition_channel_id AND k.duration_t <= g.t
GROUP BY c.acquisition_channel_id, g.t
