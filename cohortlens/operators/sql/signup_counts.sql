-- uses: stage_customers
SELECT g.signup_month, g.acquisition_channel_id, coalesce(c.n, 0) AS signups
FROM (
  SELECT CAST(m AS DATE) AS signup_month, a.acquisition_channel_id
  FROM acquisition_channels a,
       (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m) months
) g
LEFT JOIN (
  SELECT signup_month, acquisition_channel_id, count(*) AS n
  FROM stage_customers
  WHERE signup_month IS NOT NULL AND acquisition_channel_id IS NOT NULL
  GROUP BY signup_month, acquisition_channel_id
) c ON g.signup_month = c.signup_month AND g.acquisition_channel_id = c.acquisition_channel_id
