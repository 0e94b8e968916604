-- The lines of existing orders, with product and order.
-- uses: int_order_items_enriched
SELECT line.*, o.status, o.order_date, o.customer_id
FROM int_order_items_enriched line
JOIN raw_orders o ON o.id = line.order_id
