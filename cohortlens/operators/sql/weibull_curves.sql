-- uses:
-- Values are rounded as Python's round does: the nearest decimal to the double's
-- exact binary value, exact ties to even, using an error-free product.
SELECT acquisition_channel_id, tenure_month_t, survival_probability_s_t, ci_lower_bound, ci_upper_bound
FROM (
SELECT acquisition_channel_id, tenure_month_t,
       (s) * 10000.0::DOUBLE AS _p_survival_probability_s_t,
       134217729.0::DOUBLE * (s) AS _c_survival_probability_s_t,
       _c_survival_probability_s_t - (_c_survival_probability_s_t - (s)) AS _h_survival_probability_s_t,
       (s) - _h_survival_probability_s_t AS _l_survival_probability_s_t,
       (_h_survival_probability_s_t * 10000.0::DOUBLE - _p_survival_probability_s_t) + _l_survival_probability_s_t * 10000.0::DOUBLE AS _e_survival_probability_s_t,
       floor(_p_survival_probability_s_t) AS _f_survival_probability_s_t,
       (CASE WHEN (s) IS NULL THEN NULL WHEN _p_survival_probability_s_t - _f_survival_probability_s_t > 0.5 THEN _f_survival_probability_s_t + 1 WHEN _p_survival_probability_s_t - _f_survival_probability_s_t < 0.5 THEN _f_survival_probability_s_t WHEN _e_survival_probability_s_t > 0 THEN _f_survival_probability_s_t + 1 WHEN _e_survival_probability_s_t < 0 THEN _f_survival_probability_s_t WHEN _f_survival_probability_s_t % 2 = 0 THEN _f_survival_probability_s_t ELSE _f_survival_probability_s_t + 1 END) / 10000.0::DOUBLE AS survival_probability_s_t,
       (lo) * 10000.0::DOUBLE AS _p_ci_lower_bound,
       134217729.0::DOUBLE * (lo) AS _c_ci_lower_bound,
       _c_ci_lower_bound - (_c_ci_lower_bound - (lo)) AS _h_ci_lower_bound,
       (lo) - _h_ci_lower_bound AS _l_ci_lower_bound,
       (_h_ci_lower_bound * 10000.0::DOUBLE - _p_ci_lower_bound) + _l_ci_lower_bound * 10000.0::DOUBLE AS _e_ci_lower_bound,
       floor(_p_ci_lower_bound) AS _f_ci_lower_bound,
       (CASE WHEN (lo) IS NULL THEN NULL WHEN _p_ci_lower_bound - _f_ci_lower_bound > 0.5 THEN _f_ci_lower_bound + 1 WHEN _p_ci_lower_bound - _f_ci_lower_bound < 0.5 THEN _f_ci_lower_bound WHEN _e_ci_lower_bound > 0 THEN _f_ci_lower_bound + 1 WHEN _e_ci_lower_bound < 0 THEN _f_ci_lower_bound WHEN _f_ci_lower_bound % 2 = 0 THEN _f_ci_lower_bound ELSE _f_ci_lower_bound + 1 END) / 10000.0::DOUBLE AS ci_lower_bound,
       (hi) * 10000.0::DOUBLE AS _p_ci_upper_bound,
       134217729.0::DOUBLE * (hi) AS _c_ci_upper_bound,
       _c_ci_upper_bound - (_c_ci_upper_bound - (hi)) AS _h_ci_upper_bound,
       (hi) - _h_ci_upper_bound AS _l_ci_upper_bound,
       (_h_ci_upper_bound * 10000.0::DOUBLE - _p_ci_upper_bound) + _l_ci_upper_bound * 10000.0::DOUBLE AS _e_ci_upper_bound,
       floor(_p_ci_upper_bound) AS _f_ci_upper_bound,
       (CASE WHEN (hi) IS NULL THEN NULL WHEN _p_ci_upper_bound - _f_ci_upper_bound > 0.5 THEN _f_ci_upper_bound + 1 WHEN _p_ci_upper_bound - _f_ci_upper_bound < 0.5 THEN _f_ci_upper_bound WHEN _e_ci_upper_bound > 0 THEN _f_ci_upper_bound + 1 WHEN _e_ci_upper_bound < 0 THEN _f_ci_upper_bound WHEN _f_ci_upper_bound % 2 = 0 THEN _f_ci_upper_bound ELSE _f_ci_upper_bound + 1 END) / 10000.0::DOUBLE AS ci_upper_bound
FROM (
  SELECT *, greatest(0.0::DOUBLE, s - ci_width * (1.0::DOUBLE - s)) AS lo,
            least(1.0::DOUBLE, s + ci_width * (1.0::DOUBLE - s)) AS hi
  FROM (SELECT p.acquisition_channel_id, CAST(g.t AS INTEGER) AS tenure_month_t, p.ci_width,
       CASE WHEN g.t = 0 THEN 1.0::DOUBLE
            ELSE exp(-pow(0.38::DOUBLE * p.hazard_mult * CAST(g.t AS DOUBLE), 0.82::DOUBLE)) END AS s
FROM projection_params p, range(0, 25) g(t)) c
) b
) rounded
