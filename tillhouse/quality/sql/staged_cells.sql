-- Every value of every staging view, as text.
-- uses: stg_categories, stg_suppliers, stg_products, stg_customers, stg_orders
-- uses: stg_order_items, stg_payments, stg_inventory, stg_reviews, stg_order_events
SELECT relation, row_id, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS value
FROM (
    SELECT 'stg_categories', category_id, to_json(t) FROM stg_categories t
    UNION ALL SELECT 'stg_suppliers', supplier_id, to_json(t) FROM stg_suppliers t
    UNION ALL SELECT 'stg_products', product_id, to_json(t) FROM stg_products t
    UNION ALL SELECT 'stg_customers', customer_id, to_json(t) FROM stg_customers t
    UNION ALL SELECT 'stg_orders', order_id, to_json(t) FROM stg_orders t
    UNION ALL SELECT 'stg_order_items', order_item_id, to_json(t) FROM stg_order_items t
    UNION ALL SELECT 'stg_payments', payment_id, to_json(t) FROM stg_payments t
    UNION ALL SELECT 'stg_inventory', inventory_id, to_json(t) FROM stg_inventory t
    UNION ALL SELECT 'stg_reviews', review_id, to_json(t) FROM stg_reviews t
    UNION ALL SELECT 'stg_order_events', event_id, to_json(t) FROM stg_order_events t
) AS staged (relation, row_id, cells)
