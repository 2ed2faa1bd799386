-- uses: survival_input
SELECT acquisition_channel_id, duration_t, at_risk, events, censored, survival,
       survival * sqrt(g) AS greenwood_se,
       CASE WHEN survival = 0 OR survival = 1 THEN survival
            ELSE pow(survival, exp(1.959964 * sqrt(g) / abs(ln(CASE WHEN survival > 0 AND survival < 1 THEN survival ELSE 0.5 END)))) END AS ci_lower,
       CASE WHEN survival = 0 OR survival = 1 THEN survival
            ELSE pow(survival, exp(-1.959964 * sqrt(g) / abs(ln(CASE WHEN survival > 0 AND survival < 1 THEN survival ELSE 0.5 END)))) END AS ci_upper
FROM (
  SELECT *,
         product(1.0 - CAST(events AS DOUBLE) / at_risk) OVER w AS survival,
         sum(CASE WHEN at_risk > events THEN CAST(events AS DOUBLE) / (CAST(at_risk AS DOUBLE) * (at_risk - events)) ELSE 0.0 END) OVER w AS g
  FROM (
    SELECT *, sum(n) OVER (PARTITION BY acquisition_channel_id ORDER BY duration_t DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
    FROM (
      SELECT acquisition_channel_id, CAST(observed_duration_t AS DOUBLE) AS duration_t, count(*) AS n,
             sum(event_churned_e) AS events, count(*) - sum(event_churned_e) AS censored
      FROM survival_input
      GROUP BY acquisition_channel_id, CAST(observed_duration_t AS DOUBLE)
    ) c
  ) r
  WINDOW w AS (PARTITION BY acquisition_channel_id ORDER BY duration_t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) k
