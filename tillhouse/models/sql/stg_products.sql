SELECT id AS product_id, name AS product_name, category_id, supplier_id, price, cost, price - cost AS margin, created_at
FROM raw_products
