-- The rows that loading the source tables as extracts accepts and rejects.
WITH
    categories AS (SELECT id FROM raw_categories),
    suppliers AS (SELECT id FROM raw_suppliers),
    products AS (SELECT id FROM raw_products),
    customers AS (SELECT id FROM raw_customers),
    order_ids AS (SELECT id FROM raw_orders)
SELECT
    listed.table_name,
    count(judged.table_name) AS rows_read,
    count(judged.table_name) FILTER (broken_rule IS NULL AND is_orphan IS NOT TRUE) AS rows_loaded,
    count(*) FILTER (broken_rule = 'rating') AS bad_rating,
    count(*) FILTER (broken_rule = 'email') AS duplicate_email,
    count(*) FILTER (broken_rule IS NULL AND is_orphan) AS missing_parent
FROM (
    SELECT 'raw_categories', NULL, parent_category_id NOT IN (FROM categories) FROM raw_categories
    UNION ALL SELECT 'raw_suppliers', NULL, false FROM raw_suppliers
    UNION ALL SELECT 'raw_products', NULL, category_id NOT IN (FROM categories) OR supplier_id NOT IN (FROM suppliers)
        FROM raw_products
    UNION ALL SELECT
        'raw_customers', if(email NOT NULL AND id > min(id) OVER (PARTITION BY email), 'email', NULL), false
        FROM raw_customers
    UNION ALL SELECT 'raw_orders', NULL, customer_id NOT IN (FROM customers) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', NULL, order_id NOT IN (FROM order_ids) OR product_id NOT IN (FROM products)
        FROM raw_order_items
    UNION ALL SELECT 'raw_payments', NULL, order_id NOT IN (FROM order_ids) FROM raw_payments
    UNION ALL SELECT 'raw_inventory', NULL, product_id NOT IN (FROM products) FROM raw_inventory
    UNION ALL SELECT
        'raw_reviews', if(rating NOT BETWEEN 1 AND 5, 'rating', NULL),
        product_id NOT IN (FROM products) OR customer_id NOT IN (FROM customers)
        FROM raw_reviews
    UNION ALL SELECT 'raw_order_events', NULL, order_id NOT IN (FROM order_ids) FROM raw_order_events
) AS judged (table_name, broken_rule, is_orphan)
RIGHT JOIN unnest([
    'raw_categories', 'raw_suppliers', 'raw_products', 'raw_customers', 'raw_orders',
    'raw_order_items', 'raw_payments', 'raw_inventory', 'raw_reviews', 'raw_order_events'
]) AS listed (table_name) ON listed.table_name = judged.table_name
GROUP BY listed.table_name
