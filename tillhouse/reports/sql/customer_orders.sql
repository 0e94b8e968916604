-- The counted orders that belong to a customer's history.
-- uses: counted_orders
FROM counted_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
