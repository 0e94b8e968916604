-- uses: first_events
SELECT
    channel, count(*) AS placed_orders, count(confirmed_at) AS confirmed_orders, count(shipped_at) AS shipped_orders,
    count(delivered_at) AS delivered_orders, delivered_orders / placed_orders AS delivery_rate
FROM (FROM first_events WHERE event_type = 'placed') AS placed,
LATERAL (
    SELECT min(created_at) AS confirmed_at FROM raw_order_events
    WHERE order_id = placed.order_id AND event_type = 'confirmed' AND created_at >= placed.created_at
),
LATERAL (
    SELECT min(created_at) AS shipped_at FROM raw_order_events
    WHERE order_id = placed.order_id AND event_type = 'shipped' AND created_at >= confirmed_at
),
LATERAL (
    SELECT min(created_at) AS delivered_at FROM raw_order_events
    WHERE order_id = placed.order_id AND event_type = 'delivered' AND created_at >= shipped_at
)
GROUP BY channel
