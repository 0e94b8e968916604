-- Ids are filled in the source, so of the keys only the month can be null.
-- uses: staged_cells, counted_orders, sales
SELECT relation, column_name, row_id
FROM staged_cells
WHERE value IS NULL AND relation || '.' || column_name IN (
    'stg_customers.email', 'stg_categories.category_name',
    'stg_products.category_id', 'stg_products.supplier_id', 'stg_products.price',
    'stg_orders.customer_id', 'stg_orders.order_status',
    'stg_order_items.order_id', 'stg_order_items.product_id', 'stg_order_items.quantity',
    'stg_payments.order_id', 'stg_payments.payment_method', 'stg_payments.payment_status',
    'stg_inventory.product_id', 'stg_reviews.rating', 'stg_order_events.order_id', 'stg_order_events.event_type'
)
UNION ALL SELECT 'fct_orders', 'customer_id', order_id FROM counted_orders WHERE customer_id IS NULL
UNION ALL SELECT DISTINCT 'monthly_revenue', 'month', NULL::BIGINT FROM sales WHERE month IS NULL
