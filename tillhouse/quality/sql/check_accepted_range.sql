-- uses: counted_orders
SELECT relation, column_name, row_id, value::DECIMAL(38, 2) AS value
FROM (
    SELECT 'stg_products', 'price', id, price FROM raw_products WHERE price <= 0
    UNION ALL SELECT 'stg_order_items', 'quantity', id, quantity FROM raw_order_items WHERE quantity < 1
    UNION ALL SELECT 'stg_reviews', 'rating', id, rating FROM raw_reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'fct_orders', 'order_total', order_id, order_total FROM counted_orders WHERE order_total < 0
) AS cells (relation, column_name, row_id, value)
