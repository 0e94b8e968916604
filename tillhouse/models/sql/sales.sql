-- uses: counted_orders
SELECT * FROM counted_orders WHERE order_status = 'completed'
