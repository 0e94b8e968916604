-- uses: ordered_lines
SELECT
    warehouse_location,
    CASE
        WHEN idle_days IS NULL THEN 'never_sold'
        WHEN idle_days <= 30 THEN '0_30'
        WHEN idle_days <= 90 THEN '31_90'
        WHEN idle_days <= 180 THEN '91_180'
        ELSE 'over_180'
    END AS idle_band,
    count(DISTINCT product_id) AS product_count,
    sum(quantity_on_hand)::BIGINT AS units_on_hand,
    ifnull(sum(quantity_on_hand * cost::DECIMAL(20, 2)), 0) AS stock_value,
    ifnull(sum(quantity_on_hand) FILTER (cost IS NULL), 0)::BIGINT AS uncosted_units
FROM raw_inventory
LEFT JOIN (
    SELECT product_id, DATE '2025-01-15' - max(order_date) AS idle_days
    FROM ordered_lines
    WHERE status = 'completed' AND quantity > 0 AND order_date <= DATE '2025-01-15'
    GROUP BY product_id
) USING (product_id)
LEFT JOIN raw_products ON raw_products.id = product_id
WHERE quantity_on_hand > 0
GROUP BY ALL
