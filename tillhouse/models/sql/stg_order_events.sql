SELECT * RENAME (id AS event_id, created_at AS event_timestamp) FROM raw_order_events
