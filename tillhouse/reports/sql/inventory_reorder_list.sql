-- uses: ordered_lines, stg_inventory
SELECT *, if(units_30d > 0, 30 * available / units_30d, NULL) AS days_of_cover
FROM (
    SELECT
        p.id AS product_id, supplier_id,
        (SELECT is_active FROM raw_suppliers WHERE id = p.supplier_id) AS supplier_is_active,
        low_warehouses, available,
        (
            SELECT ifnull(sum(quantity), 0)::BIGINT FROM ordered_lines line
            WHERE line.product_id = p.id AND status = 'completed' AND order_date BETWEEN '2024-12-16' AND '2025-01-14'
        ) AS units_30d
    FROM raw_products p
    JOIN (
        SELECT
            product_id,
            list_sort(list_distinct(list(warehouse_location) FILTER (is_below_reorder_point))) AS low_warehouses,
            ifnull(sum(quantity_available), 0)::BIGINT AS available
        FROM stg_inventory GROUP BY product_id HAVING bool_or(is_below_reorder_point)
    ) AS stock ON stock.product_id = p.id
)
