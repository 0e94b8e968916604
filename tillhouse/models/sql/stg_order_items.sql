SELECT * RENAME (id AS order_item_id), quantity * unit_price::DECIMAL(21, 2) AS line_total FROM raw_order_items
