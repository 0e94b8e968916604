-- Each order's first dated event of each type.
-- uses: event_fields
FROM event_fields
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, event_type ORDER BY created_at, id) = 1
