-- uses: order_fact
SELECT * FROM order_fact
