-- uses: channel_cac, stage_channel_spend
SELECT 'cohort_without_spend' AS issue, c.cohort_month AS month, c.acquisition_channel_id,
       CAST(NULL AS DECIMAL(12,2)) AS amount, c.acquired_customers_count AS customers
FROM channel_cac c
WHERE c.acquisition_channel_id IN (SELECT acquisition_channel_id FROM stage_channel_spend WHERE marketing_spend > 0)
  AND NOT EXISTS (SELECT 1 FROM stage_channel_spend s
                  WHERE s.spend_month = c.cohort_month AND s.acquisition_channel_id = c.acquisition_channel_id)
UNION ALL
SELECT 'spend_without_cohort', s.spend_month, s.acquisition_channel_id, s.marketing_spend, CAST(NULL AS BIGINT)
FROM stage_channel_spend s
WHERE (s.marketing_spend IS NULL OR s.marketing_spend <> 0)
  AND NOT EXISTS (SELECT 1 FROM channel_cac c
                  WHERE c.cohort_month = s.spend_month AND c.acquisition_channel_id = s.acquisition_channel_id)
