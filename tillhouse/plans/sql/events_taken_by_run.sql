-- A run takes the rows of its load that are later than everything delivered before. That is the
-- greatest stored time: a later row would have been taken, and only a later one can replace it.
SELECT *, DATE '0001-01-01' AS run FROM raw_order_events
UNION ALL
SELECT DISTINCT * FROM order_event_loads this
WHERE created_at > (SELECT max(created_at) FROM raw_order_events)
    AND created_at > (
        SELECT ifnull(max(created_at), '-infinity') FROM order_event_loads WHERE load_date < this.load_date
    )
