WITH dated AS (FROM raw_order_events WHERE created_at IS NOT NULL)
SELECT
    o.id AS order_id,
    status AS order_status,
    CASE event_type
        WHEN 'delivered' THEN 'completed' WHEN 'cancelled' THEN 'cancelled' WHEN 'refunded' THEN 'returned'
        ELSE 'processing'
    END AS implied_status,
    closing.id AS closing_event_id,
    closing.created_at AS closed_at
FROM raw_orders o
LEFT JOIN (
    FROM dated WHERE event_type IN ('delivered', 'cancelled', 'refunded')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, id DESC) = 1
) AS closing ON closing.order_id = o.id
WHERE o.id IN (SELECT order_id FROM dated) AND status IS DISTINCT FROM implied_status
