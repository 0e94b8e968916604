-- The events that have an order id, with the text members of their data.
SELECT
    * EXCLUDE (data),
    if(json_type(data, '$.channel') = 'VARCHAR', data ->> '$.channel', NULL) AS channel,
    if(json_type(data, '$.carrier') = 'VARCHAR', data ->> '$.carrier', NULL) AS carrier,
    if(json_type(data, '$.tracking') = 'VARCHAR', data ->> '$.tracking', NULL) AS tracking,
    if(json_type(data, '$.reason') = 'VARCHAR', data ->> '$.reason', NULL) AS reason
FROM (SELECT *, if(json_valid(event_data), event_data, NULL) AS data FROM raw_order_events WHERE order_id IS NOT NULL)
