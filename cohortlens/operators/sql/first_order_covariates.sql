-- uses: order_fact
SELECT customer_id, gross_order_value AS m0_gross_order_value,
       -- discount / gross rounded half away from zero to 4 places, both in cents
       CASE WHEN g = 0 THEN NULL
            ELSE sign(d) * ((2 * abs(d) * 10000 + g) // (2 * g)) / 10000.0 END AS m0_discount_share
FROM (
  SELECT customer_id, gross_order_value,
         CAST(discount_amount * 100 AS HUGEINT) AS d,
         CAST(gross_order_value * 100 AS HUGEINT) AS g
  FROM order_fact
  WHERE customer_order_sequence = 1
) f
