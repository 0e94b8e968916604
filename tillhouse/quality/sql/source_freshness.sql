SELECT
    *,
    (epoch_us(TIMESTAMP '2025-01-15') - epoch_us(max_loaded_at)) / 3.6e9 AS age_hours,
    CASE
        WHEN table_name = 'raw_order_items' THEN 'skipped'
        WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
        WHEN age_hours > 24 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT 'raw_categories', max(created_at) FROM raw_categories
    UNION ALL SELECT 'raw_suppliers', max(created_at) FROM raw_suppliers
    UNION ALL SELECT 'raw_products', max(created_at) FROM raw_products
    UNION ALL SELECT 'raw_customers', max(created_at) FROM raw_customers
    UNION ALL SELECT 'raw_orders', max(created_at) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', NULL
    UNION ALL SELECT 'raw_payments', max(created_at) FROM raw_payments
    UNION ALL SELECT 'raw_inventory', max(updated_at) FROM raw_inventory
    UNION ALL SELECT 'raw_reviews', max(created_at) FROM raw_reviews
    UNION ALL SELECT 'raw_order_events', max(created_at) FROM raw_order_events
) AS newest (table_name, max_loaded_at)
