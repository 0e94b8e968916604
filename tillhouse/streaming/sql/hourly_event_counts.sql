SELECT date_trunc('hour', created_at) AS window_start, event_type, count(*) AS event_count
FROM raw_order_events
WHERE created_at IS NOT NULL
GROUP BY ALL
