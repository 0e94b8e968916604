-- uses: stg_order_items, int_customer_orders
SELECT
    CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN order_total < 10 THEN 'below_minimum'
        WHEN order_status IS DISTINCT FROM 'completed' THEN 'not_completed'
        WHEN order_date IS NULL OR order_date NOT BETWEEN '2024-01-01' AND '2024-12-30' THEN 'outside_calendar'
        ELSE 'daily_sales'
    END AS bucket,
    p.id IS NOT NULL AS product_known,
    count(*) AS line_count,
    ifnull(sum(line_total), 0) AS revenue
FROM stg_order_items line
LEFT JOIN int_customer_orders o ON o.order_id = line.order_id
LEFT JOIN raw_products p ON p.id = line.product_id
GROUP BY ALL
