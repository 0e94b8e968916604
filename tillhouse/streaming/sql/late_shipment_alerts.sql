SELECT
    order_id,
    min(created_at) FILTER (event_type = 'placed') AS placed_at,
    placed_at + INTERVAL 72 HOURS AS deadline,
    min(created_at) FILTER (event_type IN ('shipped', 'cancelled')) AS resolved_at
FROM raw_order_events
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING deadline < (SELECT max(created_at) FROM raw_order_events WHERE order_id IS NOT NULL)
    AND (resolved_at IS NULL OR resolved_at > deadline)
