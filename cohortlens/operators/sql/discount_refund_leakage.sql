-- uses: order_fact
SELECT acquisition_channel_id, orders, gross,
       -- shares of gross rounded half away from zero to 4 places, from sums in cents
       CASE WHEN gc = 0 THEN NULL ELSE sign(dc) * ((2 * abs(dc) * 1000000 + gc * 100) // (2 * gc * 100)) / 10000.0 END AS discount_share,
       CASE WHEN gc = 0 THEN NULL ELSE sign(rc) * ((2 * abs(rc) * 1000000 + gc * 100) // (2 * gc * 100)) / 10000.0 END AS refund_share,
       CASE WHEN gc = 0 THEN NULL ELSE sign(mc) * ((2 * abs(mc) * 1000000 + gc * 100) // (2 * gc * 100)) / 10000.0 END AS margin_share,
       full_refund_orders
FROM (
  SELECT acquisition_channel_id, count(*) AS orders,
         CAST(sum(gross_order_value) AS DECIMAL(22,2)) AS gross,
         CAST(sum(gross_order_value) * 100 AS HUGEINT) AS gc,
         CAST(sum(discount_amount) * 100 AS HUGEINT) AS dc,
         CAST(sum(refund_amount) * 100 AS HUGEINT) AS rc,
         CAST(sum(gross_contribution_margin) * 100 AS HUGEINT) AS mc,
         count(*) FILTER (WHERE refund_amount = gross_order_value) AS full_refund_orders
  FROM order_fact
  GROUP BY acquisition_channel_id
) s
