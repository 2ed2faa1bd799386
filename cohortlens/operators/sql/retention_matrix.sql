-- uses: cohort_retention
SELECT cohort_month, acquisition_channel_id,
       CASE WHEN date_add(cohort_month, INTERVAL 0 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 0 THEN retention_rate END), 0.0) END AS m0,
       CASE WHEN date_add(cohort_month, INTERVAL 1 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 1 THEN retention_rate END), 0.0) END AS m1,
       CASE WHEN date_add(cohort_month, INTERVAL 2 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 2 THEN retention_rate END), 0.0) END AS m2,
       CASE WHEN date_add(cohort_month, INTERVAL 3 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 3 THEN retention_rate END), 0.0) END AS m3,
       CASE WHEN date_add(cohort_month, INTERVAL 4 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 4 THEN retention_rate END), 0.0) END AS m4,
       CASE WHEN date_add(cohort_month, INTERVAL 5 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 5 THEN retention_rate END), 0.0) END AS m5,
       CASE WHEN date_add(cohort_month, INTERVAL 6 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 6 THEN retention_rate END), 0.0) END AS m6,
       CASE WHEN date_add(cohort_month, INTERVAL 7 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 7 THEN retention_rate END), 0.0) END AS m7,
       CASE WHEN date_add(cohort_month, INTERVAL 8 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 8 THEN retention_rate END), 0.0) END AS m8,
       CASE WHEN date_add(cohort_month, INTERVAL 9 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 9 THEN retention_rate END), 0.0) END AS m9,
       CASE WHEN date_add(cohort_month, INTERVAL 10 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 10 THEN retention_rate END), 0.0) END AS m10,
       CASE WHEN date_add(cohort_month, INTERVAL 11 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 11 THEN retention_rate END), 0.0) END AS m11,
       CASE WHEN date_add(cohort_month, INTERVAL 12 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 12 THEN retention_rate END), 0.0) END AS m12,
       CASE WHEN date_add(cohort_month, INTERVAL 13 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 13 THEN retention_rate END), 0.0) END AS m13,
       CASE WHEN date_add(cohort_month, INTERVAL 14 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 14 THEN retention_rate END), 0.0) END AS m14,
       CASE WHEN date_add(cohort_month, INTERVAL 15 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 15 THEN retention_rate END), 0.0) END AS m15,
       CASE WHEN date_add(cohort_month, INTERVAL 16 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 16 THEN retention_rate END), 0.0) END AS m16,
       CASE WHEN date_add(cohort_month, INTERVAL 17 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 17 THEN retention_rate END), 0.0) END AS m17,
       CASE WHEN date_add(cohort_month, INTERVAL 18 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 18 THEN retention_rate END), 0.0) END AS m18,
       CASE WHEN date_add(cohort_month, INTERVAL 19 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 19 THEN retention_rate END), 0.0) END AS m19,
       CASE WHEN date_add(cohort_month, INTERVAL 20 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 20 THEN retention_rate END), 0.0) END AS m20,
       CASE WHEN date_add(cohort_month, INTERVAL 21 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 21 THEN retention_rate END), 0.0) END AS m21,
       CASE WHEN date_add(cohort_month, INTERVAL 22 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 22 THEN retention_rate END), 0.0) END AS m22,
       CASE WHEN date_add(cohort_month, INTERVAL 23 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 23 THEN retention_rate END), 0.0) END AS m23,
       CASE WHEN date_add(cohort_month, INTERVAL 24 MONTH) <= DATE '2025-12-01' THEN coalesce(max(CASE WHEN cohort_month_index = 24 THEN retention_rate END), 0.0) END AS m24
FROM cohort_retention
GROUP BY cohort_month, acquisition_channel_id
