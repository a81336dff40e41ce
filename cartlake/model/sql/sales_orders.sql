-- uses: timed_orders
SELECT * FROM timed_orders WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
