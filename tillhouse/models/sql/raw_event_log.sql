SELECT *, 0 AS run FROM raw_order_events
