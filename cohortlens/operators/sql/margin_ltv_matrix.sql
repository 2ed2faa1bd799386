-- uses: cumulative_ltv
SELECT cohort_month, acquisition_channel_id,
       CASE WHEN date_add(cohort_month, INTERVAL 0 MONTH) <= DATE '2025-12-01' THEN coalesce(v0) END AS m0,
       CASE WHEN date_add(cohort_month, INTERVAL 1 MONTH) <= DATE '2025-12-01' THEN coalesce(v1, v0) END AS m1,
       CASE WHEN date_add(cohort_month, INTERVAL 2 MONTH) <= DATE '2025-12-01' THEN coalesce(v2, v1, v0) END AS m2,
       CASE WHEN date_add(cohort_month, INTERVAL 3 MONTH) <= DATE '2025-12-01' THEN coalesce(v3, v2, v1, v0) END AS m3,
       CASE WHEN date_add(cohort_month, INTERVAL 4 MONTH) <= DATE '2025-12-01' THEN coalesce(v4, v3, v2, v1, v0) END AS m4,
       CASE WHEN date_add(cohort_month, INTERVAL 5 MONTH) <= DATE '2025-12-01' THEN coalesce(v5, v4, v3, v2, v1, v0) END AS m5,
       CASE WHEN date_add(cohort_month, INTERVAL 6 MONTH) <= DATE '2025-12-01' THEN coalesce(v6, v5, v4, v3, v2, v1, v0) END AS m6,
       CASE WHEN date_add(cohort_month, INTERVAL 7 MONTH) <= DATE '2025-12-01' THEN coalesce(v7, v6, v5, v4, v3, v2, v1, v0) END AS m7,
       CASE WHEN date_add(cohort_month, INTERVAL 8 MONTH) <= DATE '2025-12-01' THEN coalesce(v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m8,
       CASE WHEN date_add(cohort_month, INTERVAL 9 MONTH) <= DATE '2025-12-01' THEN coalesce(v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m9,
       CASE WHEN date_add(cohort_month, INTERVAL 10 MONTH) <= DATE '2025-12-01' THEN coalesce(v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m10,
       CASE WHEN date_add(cohort_month, INTERVAL 11 MONTH) <= DATE '2025-12-01' THEN coalesce(v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m11,
       CASE WHEN date_add(cohort_month, INTERVAL 12 MONTH) <= DATE '2025-12-01' THEN coalesce(v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m12,
       CASE WHEN date_add(cohort_month, INTERVAL 13 MONTH) <= DATE '2025-12-01' THEN coalesce(v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m13,
       CASE WHEN date_add(cohort_month, INTERVAL 14 MONTH) <= DATE '2025-12-01' THEN coalesce(v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m14,
       CASE WHEN date_add(cohort_month, INTERVAL 15 MONTH) <= DATE '2025-12-01' THEN coalesce(v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m15,
       CASE WHEN date_add(cohort_month, INTERVAL 16 MONTH) <= DATE '2025-12-01' THEN coalesce(v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m16,
       CASE WHEN date_add(cohort_month, INTERVAL 17 MONTH) <= DATE '2025-12-01' THEN coalesce(v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m17,
       CASE WHEN date_add(cohort_month, INTERVAL 18 MONTH) <= DATE '2025-12-01' THEN coalesce(v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m18,
       CASE WHEN date_add(cohort_month, INTERVAL 19 MONTH) <= DATE '2025-12-01' THEN coalesce(v19, v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m19,
       CASE WHEN date_add(cohort_month, INTERVAL 20 MONTH) <= DATE '2025-12-01' THEN coalesce(v20, v19, v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m20,
       CASE WHEN date_add(cohort_month, INTERVAL 21 MONTH) <= DATE '2025-12-01' THEN coalesce(v21, v20, v19, v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m21,
       CASE WHEN date_add(cohort_month, INTERVAL 22 MONTH) <= DATE '2025-12-01' THEN coalesce(v22, v21, v20, v19, v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m22,
       CASE WHEN date_add(cohort_month, INTERVAL 23 MONTH) <= DATE '2025-12-01' THEN coalesce(v23, v22, v21, v20, v19, v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m23,
       CASE WHEN date_add(cohort_month, INTERVAL 24 MONTH) <= DATE '2025-12-01' THEN coalesce(v24, v23, v22, v21, v20, v19, v18, v17, v16, v15, v14, v13, v12, v11, v10, v9, v8, v7, v6, v5, v4, v3, v2, v1, v0) END AS m24
FROM (
  SELECT cohort_month, acquisition_channel_id,
         max(CASE WHEN cohort_month_index = 0 THEN cumulative_margin_ltv END) AS v0,
         max(CASE WHEN cohort_month_index = 1 THEN cumulative_margin_ltv END) AS v1,
         max(CASE WHEN cohort_month_index = 2 THEN cumulative_margin_ltv END) AS v2,
         max(CASE WHEN cohort_month_index = 3 THEN cumulative_margin_ltv END) AS v3,
         max(CASE WHEN cohort_month_index = 4 THEN cumulative_margin_ltv END) AS v4,
         max(CASE WHEN cohort_month_index = 5 THEN cumulative_margin_ltv END) AS v5,
         max(CASE WHEN cohort_month_index = 6 THEN cumulative_margin_ltv END) AS v6,
         max(CASE WHEN cohort_month_index = 7 THEN cumulative_margin_ltv END) AS v7,
         max(CASE WHEN cohort_month_index = 8 THEN cumulative_margin_ltv END) AS v8,
         max(CASE WHEN cohort_month_index = 9 THEN cumulative_margin_ltv END) AS v9,
         max(CASE WHEN cohort_month_index = 10 THEN cumulative_margin_ltv END) AS v10,
         max(CASE WHEN cohort_month_index = 11 THEN cumulative_margin_ltv END) AS v11,
         max(CASE WHEN cohort_month_index = 12 THEN cumulative_margin_ltv END) AS v12,
         max(CASE WHEN cohort_month_index = 13 THEN cumulative_margin_ltv END) AS v13,
         max(CASE WHEN cohort_month_index = 14 THEN cumulative_margin_ltv END) AS v14,
         max(CASE WHEN cohort_month_index = 15 THEN cumulative_margin_ltv END) AS v15,
         max(CASE WHEN cohort_month_index = 16 THEN cumulative_margin_ltv END) AS v16,
         max(CASE WHEN cohort_month_index = 17 THEN cumulative_margin_ltv END) AS v17,
         max(CASE WHEN cohort_month_index = 18 THEN cumulative_margin_ltv END) AS v18,
         max(CASE WHEN cohort_month_index = 19 THEN cumulative_margin_ltv END) AS v19,
         max(CASE WHEN cohort_month_index = 20 THEN cumulative_margin_ltv END) AS v20,
         max(CASE WHEN cohort_month_index = 21 THEN cumulative_margin_ltv END) AS v21,
         max(CASE WHEN cohort_month_index = 22 THEN cumulative_margin_ltv END) AS v22,
         max(CASE WHEN cohort_month_index = 23 THEN cumulative_margin_ltv END) AS v23,
         max(CASE WHEN cohort_month_index = 24 THEN cumulative_margin_ltv END) AS v24
  FROM cumulative_ltv
  GROUP BY cohort_month, acquisition_channel_id
) v
