SELECT
    line.id AS order_item_id, order_id, product_id, product.name AS product_name, category_id,
    category.name AS category_name, parent_category_id, supplier_id, quantity, unit_price,
    price AS current_price, cost AS unit_cost,
    quantity * unit_price::DECIMAL(21, 2) AS line_total,
    quantity * cost::DECIMAL(21, 2) AS line_cost,
    quantity * (unit_price - cost)::DECIMAL(21, 2) AS line_margin,
    CASE sign(unit_price - price) WHEN -1 THEN 'discounted' WHEN 0 THEN 'full_price' ELSE 'premium' END AS price_type
FROM raw_order_items line
LEFT JOIN raw_products product ON product.id = product_id
LEFT JOIN raw_categories category ON category.id = category_id
