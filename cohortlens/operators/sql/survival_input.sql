-- uses: customer_lifetime, first_order_covariates
SELECT customer_id, acquisition_channel_id, is_paid_acquisition, cohort_month,
       m0_gross_order_value, m0_discount_share, lifetime_orders_count, lifetime_margin_total,
       -- months of 30.4375 days, rounded half up to 3 places and then to 2
       CAST(((2 * ((2 * span * 1000 + 2629800000000) // (2 * 2629800000000)) + 10) // 20) * 0.01 AS DECIMAL(18,2)) AS observed_duration_t,
       CASE WHEN epoch_us(TIMESTAMP '2025-12-31 23:59:59') - epoch_us(last_order_timestamp) > 90 * CAST(86400000000 AS HUGEINT)
            THEN 1 ELSE 0 END AS event_churned_e
FROM (
  SELECT l.*, v.m0_gross_order_value, v.m0_discount_share,
         CAST(CASE WHEN l.lifetime_orders_count > 1
                   THEN epoch_us(l.last_order_timestamp) - epoch_us(l.first_order_timestamp)
                   ELSE 30 * CAST(86400000000 AS BIGINT) END AS HUGEINT) AS span
  FROM customer_lifetime l
  JOIN first_order_covariates v ON l.customer_id = v.customer_id
) t
