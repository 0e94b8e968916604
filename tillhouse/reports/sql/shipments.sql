-- uses: first_events
SELECT
    order_id, carrier, created_at AS shipped_at,
    (
        SELECT epoch_us(min(created_at)) - epoch_us(shipped.created_at) FROM raw_order_events
        WHERE order_id = shipped.order_id AND event_type = 'delivered' AND created_at >= shipped.created_at
    ) / 3.6e9 AS transit_hours
FROM first_events shipped
WHERE event_type = 'shipped'
