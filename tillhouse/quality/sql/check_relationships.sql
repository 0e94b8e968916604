-- uses: counted_orders
SELECT *
FROM (
    SELECT 'stg_products', 'category_id', id, category_id FROM raw_products
    UNION ALL SELECT 'stg_products', 'supplier_id', id, supplier_id FROM raw_products
    UNION ALL SELECT 'stg_orders', 'customer_id', id, customer_id FROM raw_orders
    UNION ALL SELECT 'stg_order_items', 'order_id', id, order_id FROM raw_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', id, product_id FROM raw_order_items
    UNION ALL SELECT 'stg_payments', 'order_id', id, order_id FROM raw_payments
    UNION ALL SELECT 'stg_inventory', 'product_id', id, product_id FROM raw_inventory
    UNION ALL SELECT 'stg_order_events', 'order_id', id, order_id FROM raw_order_events
    UNION ALL SELECT 'fct_orders', 'customer_id', order_id, customer_id FROM counted_orders
) AS children (relation, column_name, row_id, missing_key)
ANTI JOIN (
    SELECT 'category_id', id FROM raw_categories
    UNION ALL SELECT 'supplier_id', id FROM raw_suppliers
    UNION ALL SELECT 'customer_id', id FROM raw_customers
    UNION ALL SELECT 'order_id', id FROM raw_orders
    UNION ALL SELECT 'product_id', id FROM raw_products
) AS parents (column_name, missing_key) USING (column_name, missing_key)
WHERE missing_key IS NOT NULL
