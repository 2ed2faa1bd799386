-- uses: order_fact
SELECT order_month, count(*) AS rows_written FROM order_fact GROUP BY order_month
