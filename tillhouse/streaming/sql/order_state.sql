SELECT
    order_id,
    count(*) AS event_count,
    min(created_at) AS first_event_at,
    last(id ORDER BY created_at, id) AS last_event_id,
    last(event_type ORDER BY created_at, id) AS last_event_type,
    max(created_at) AS last_event_at,
    count(*) FILTER (event_type = 'delivered') > 0 AS was_delivered,
    count(*) FILTER (event_type IN ('cancelled', 'refunded')) > 0 AS was_cancelled_or_refunded
FROM raw_order_events
WHERE order_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY order_id
