-- What a full refresh changes in an event fact that was loaded incrementally.
-- uses: fct_order_events_incremental, fct_order_events_late_merge
SELECT
    event_id,
    fresh.order_id,
    CASE
        WHEN stale.event_id IS NULL THEN 'added'
        WHEN (stale.order_id, stale.event_type, stale.event_timestamp, stale.event_data)
            IS DISTINCT FROM (fresh.order_id, fresh.event_type, fresh.event_timestamp, fresh.event_data)
            THEN 'corrected'
        WHEN (stale.previous_event_type, stale.previous_event_timestamp)
            IS DISTINCT FROM (fresh.previous_event_type, fresh.previous_event_timestamp)
            THEN 'relinked'
    END AS repair
FROM fct_order_events_late_merge fresh
LEFT JOIN fct_order_events_incremental stale USING (event_id)
WHERE repair IS NOT NULL
