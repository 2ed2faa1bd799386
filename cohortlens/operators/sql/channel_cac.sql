-- uses: assign_cohorts, stage_channel_spend
SELECT cohort_month, acquisition_channel_id, acquired_customers_count, total_marketing_spend,
       -- spend / customers rounded half away from zero to cents, in integer cents
       sign(cents) * ((2 * abs(cents) + acquired_customers_count) // (2 * acquired_customers_count)) / 100.0 AS channel_cac
FROM (
  SELECT a.cohort_month, a.acquisition_channel_id, a.n AS acquired_customers_count,
         CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS total_marketing_spend,
         CAST(coalesce(s.spend, 0) * 100 AS HUGEINT) AS cents
  FROM (SELECT cohort_month, acquisition_channel_id, count(DISTINCT customer_id) AS n
        FROM assign_cohorts GROUP BY cohort_month, acquisition_channel_id) a
  LEFT JOIN (SELECT spend_month, acquisition_channel_id, sum(marketing_spend) AS spend
             FROM stage_channel_spend GROUP BY spend_month, acquisition_channel_id) s
    ON a.cohort_month = s.spend_month AND a.acquisition_channel_id = s.acquisition_channel_id
) t
