-- Each event in its latest version.
SELECT *, 0 AS run
FROM (SELECT *, NULL::DATE AS load_date FROM raw_order_events UNION ALL SELECT * FROM order_event_loads)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC NULLS LAST) = 1
