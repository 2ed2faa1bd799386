-- uses:
-- Values are rounded as Python's round does: the nearest decimal to the double's
-- exact binary value, exact ties to even, using an error-free product.
SELECT param_id, acquisition_channel_id, wacc_hurdle_rate, margin_multiplier, cac, payback_month, nominal_ltv_24, dcf_ltv_24, dcf_ltv_to_cac, portfolio_status
FROM (
SELECT param_id, acquisition_channel_id, wacc_hurdle_rate, margin_multiplier, cac,
       CAST(CASE WHEN cac <= 0 THEN 0 ELSE first_t END AS INTEGER) AS payback_month,
       (nom) * 100.0::DOUBLE AS _p_nominal_ltv_24,
       134217729.0::DOUBLE * (nom) AS _c_nominal_ltv_24,
       _c_nominal_ltv_24 - (_c_nominal_ltv_24 - (nom)) AS _h_nominal_ltv_24,
       (nom) - _h_nominal_ltv_24 AS _l_nominal_ltv_24,
       (_h_nominal_ltv_24 * 100.0::DOUBLE - _p_nominal_ltv_24) + _l_nominal_ltv_24 * 100.0::DOUBLE AS _e_nominal_ltv_24,
       floor(_p_nominal_ltv_24) AS _f_nominal_ltv_24,
       (CASE WHEN (nom) IS NULL THEN NULL WHEN _p_nominal_ltv_24 - _f_nominal_ltv_24 > 0.5 THEN _f_nominal_ltv_24 + 1 WHEN _p_nominal_ltv_24 - _f_nominal_ltv_24 < 0.5 THEN _f_nominal_ltv_24 WHEN _e_nominal_ltv_24 > 0 THEN _f_nominal_ltv_24 + 1 WHEN _e_nominal_ltv_24 < 0 THEN _f_nominal_ltv_24 WHEN _f_nominal_ltv_24 % 2 = 0 THEN _f_nominal_ltv_24 ELSE _f_nominal_ltv_24 + 1 END) / 100.0::DOUBLE AS nominal_ltv_24,
       (dcf) * 100.0::DOUBLE AS _p_dcf_ltv_24,
       134217729.0::DOUBLE * (dcf) AS _c_dcf_ltv_24,
       _c_dcf_ltv_24 - (_c_dcf_ltv_24 - (dcf)) AS _h_dcf_ltv_24,
       (dcf) - _h_dcf_ltv_24 AS _l_dcf_ltv_24,
       (_h_dcf_ltv_24 * 100.0::DOUBLE - _p_dcf_ltv_24) + _l_dcf_ltv_24 * 100.0::DOUBLE AS _e_dcf_ltv_24,
       floor(_p_dcf_ltv_24) AS _f_dcf_ltv_24,
       (CASE WHEN (dcf) IS NULL THEN NULL WHEN _p_dcf_ltv_24 - _f_dcf_ltv_24 > 0.5 THEN _f_dcf_ltv_24 + 1 WHEN _p_dcf_ltv_24 - _f_dcf_ltv_24 < 0.5 THEN _f_dcf_ltv_24 WHEN _e_dcf_ltv_24 > 0 THEN _f_dcf_ltv_24 + 1 WHEN _e_dcf_ltv_24 < 0 THEN _f_dcf_ltv_24 WHEN _f_dcf_ltv_24 % 2 = 0 THEN _f_dcf_ltv_24 ELSE _f_dcf_ltv_24 + 1 END) / 100.0::DOUBLE AS dcf_ltv_24,
       (CASE WHEN cac > 0 THEN dcf / cac END) * 100.0::DOUBLE AS _p_dcf_ltv_to_cac,
       134217729.0::DOUBLE * (CASE WHEN cac > 0 THEN dcf / cac END) AS _c_dcf_ltv_to_cac,
       _c_dcf_ltv_to_cac - (_c_dcf_ltv_to_cac - (CASE WHEN cac > 0 THEN dcf / cac END)) AS _h_dcf_ltv_to_cac,
       (CASE WHEN cac > 0 THEN dcf / cac END) - _h_dcf_ltv_to_cac AS _l_dcf_ltv_to_cac,
       (_h_dcf_ltv_to_cac * 100.0::DOUBLE - _p_dcf_ltv_to_cac) + _l_dcf_ltv_to_cac * 100.0::DOUBLE AS _e_dcf_ltv_to_cac,
       floor(_p_dcf_ltv_to_cac) AS _f_dcf_ltv_to_cac,
       (CASE WHEN (CASE WHEN cac > 0 THEN dcf / cac END) IS NULL THEN NULL WHEN _p_dcf_ltv_to_cac - _f_dcf_ltv_to_cac > 0.5 THEN _f_dcf_ltv_to_cac + 1 WHEN _p_dcf_ltv_to_cac - _f_dcf_ltv_to_cac < 0.5 THEN _f_dcf_ltv_to_cac WHEN _e_dcf_ltv_to_cac > 0 THEN _f_dcf_ltv_to_cac + 1 WHEN _e_dcf_ltv_to_cac < 0 THEN _f_dcf_ltv_to_cac WHEN _f_dcf_ltv_to_cac % 2 = 0 THEN _f_dcf_ltv_to_cac ELSE _f_dcf_ltv_to_cac + 1 END) / 100.0::DOUBLE AS dcf_ltv_to_cac,
       CASE WHEN cac = 0 THEN 'Organic / Pure Profit' WHEN dcf < cac THEN 'Unrecovered Capital' WHEN dcf < 2 * cac THEN 'Breakeven / Recovered' ELSE 'Profitable Compounding' END AS portfolio_status
FROM (
  SELECT param_id, acquisition_channel_id, max(wacc_hurdle_rate) AS wacc_hurdle_rate,
         max(margin_multiplier) AS margin_multiplier, max(cac) AS cac,
         min(CASE WHEN cum_dcf >= cac THEN forecast_month_t END) AS first_t,
         max(CASE WHEN forecast_month_t = 24 THEN cum_nom END) AS nom,
         max(CASE WHEN forecast_month_t = 24 THEN cum_dcf END) AS dcf
  FROM (SELECT *, sum(margin) OVER w AS cum_nom, sum(disc) OVER w AS cum_dcf
FROM (
  SELECT *, margin * factor AS disc
  FROM (
    SELECT acquisition_channel_id, forecast_month_t, s, m0, aov_margin, cac, param_id, wacc_hurdle_rate, margin_multiplier,
           (CASE WHEN forecast_month_t = 0 THEN m0 ELSE s * aov_margin END) * margin_multiplier AS margin,
           1.0::DOUBLE / pow(1.0::DOUBLE + (pow(1.0::DOUBLE + wacc_hurdle_rate, 1.0::DOUBLE / 12.0::DOUBLE) - 1.0::DOUBLE), CAST(forecast_month_t AS DOUBLE)) AS factor
    FROM (SELECT p.acquisition_channel_id, CAST(g.t AS INTEGER) AS forecast_month_t, p.m0, p.aov_margin, p.cac,
       sc.param_id, sc.wacc_hurdle_rate, sc.margin_multiplier,
       CASE WHEN g.t = 0 THEN 1.0::DOUBLE
            ELSE exp(-pow(0.38::DOUBLE * p.hazard_mult * CAST(g.t AS DOUBLE), 0.82::DOUBLE)) END AS s
FROM projection_params p, range(0, 25) g(t), scenario_params sc) r
  ) a
) b
WINDOW w AS (PARTITION BY param_id, acquisition_channel_id ORDER BY forecast_month_t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) f
  GROUP BY param_id, acquisition_channel_id
) s
) rounded
