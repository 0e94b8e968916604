SELECT
    previous_event_type, event_type, count(*) AS transitions, count(DISTINCT order_id) AS orders_count,
    avg(wait) AS avg_hours, quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM (
    SELECT
        *, lag(event_type) OVER timeline AS previous_event_type,
        (epoch_us(created_at) - epoch_us(lag(created_at) OVER timeline)) / 3.6e9 AS wait
    FROM raw_order_events
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY order_id ORDER BY created_at, id)
)
WHERE wait IS NOT NULL
GROUP BY ALL
