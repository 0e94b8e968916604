-- uses: first_events
SELECT
    o.id AS order_id,
    min(e.created_at) FILTER (event_type = 'placed') AS placed_at,
    min(e.created_at) FILTER (event_type = 'confirmed') AS confirmed_at,
    min(e.created_at) FILTER (event_type = 'processing') AS processing_at,
    min(e.created_at) FILTER (event_type = 'shipped') AS shipped_at,
    min(e.created_at) FILTER (event_type = 'out_for_delivery') AS out_for_delivery_at,
    min(e.created_at) FILTER (event_type = 'delivered') AS delivered_at,
    min(e.created_at) FILTER (event_type = 'cancelled') AS cancelled_at,
    min(e.created_at) FILTER (event_type = 'refunded') AS refunded_at,
    min(channel) FILTER (event_type = 'placed') AS channel,
    min(carrier) FILTER (event_type = 'shipped') AS carrier,
    min(tracking) FILTER (event_type = 'shipped') AS tracking,
    first(reason ORDER BY e.created_at, e.id) FILTER (event_type IN ('cancelled', 'refunded')) AS reason,
    (epoch_us(shipped_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_ship,
    (epoch_us(delivered_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_deliver
FROM raw_orders o
LEFT JOIN first_events e ON e.order_id = o.id
GROUP BY o.id
