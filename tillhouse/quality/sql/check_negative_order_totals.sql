-- uses: int_customer_orders
SELECT order_id, order_total FROM int_customer_orders WHERE order_total < 0
