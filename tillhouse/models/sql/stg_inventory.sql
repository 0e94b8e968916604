SELECT
    id AS inventory_id, product_id, warehouse_location, quantity_on_hand, quantity_reserved,
    quantity_on_hand::BIGINT - quantity_reserved AS quantity_available,
    reorder_point,
    quantity_on_hand <= reorder_point AS is_below_reorder_point,
    last_restocked_at, updated_at
FROM raw_inventory
