-- uses: kaplan_meier
SELECT acquisition_channel_id, max(at_risk) AS customers, sum(events) AS churned,
       min(CASE WHEN survival <= 0.5 THEN duration_t END) AS median_duration
FROM kaplan_meier
GROUP BY acquisition_channel_id
