-- uses: counted_orders
SELECT
    month,
    count(*) AS orders_count,
    count(*) FILTER (order_status = 'completed') AS completed_orders,
    count(*) FILTER (order_status = 'processing') AS processing_orders,
    count(*) FILTER (order_status = 'returned') AS returned_orders,
    count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
    orders_count - completed_orders - processing_orders - returned_orders - cancelled_orders AS other_orders,
    returned_orders / orders_count AS returned_share,
    cancelled_orders / orders_count AS cancelled_share,
    avg(days_to_ship) AS avg_days_to_ship
FROM counted_orders
GROUP BY month
