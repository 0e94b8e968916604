-- The event fact for a table `event_log`. Events are linked only within their `run`.
-- uses: stg_order_items
SELECT
    run, e.id AS event_id, order_id, event_type, e.created_at AS event_timestamp, event_data,
    customer_id, first_name || ' ' || last_name AS customer_name, email AS customer_email,
    status AS current_order_status, order_date,
    (SELECT ifnull(sum(line_total), 0) FROM stg_order_items WHERE order_id = e.order_id) AS order_total,
    coalesce(
        list_position(['placed', 'confirmed', 'processing', 'shipped', 'out_for_delivery', 'delivered'], event_type),
        -list_position(['cancelled', 'refunded'], event_type),
        0
    ) AS event_sequence,
    event_type IN ('cancelled', 'refunded') AS is_terminal_negative,
    event_type = 'delivered' AS is_successful_completion,
    lag(event_type) OVER timeline AS previous_event_type,
    lag(e.created_at) OVER timeline AS previous_event_timestamp,
    (epoch_us(e.created_at) - epoch_us(previous_event_timestamp)) / 3.6e9 AS hours_since_previous_event
FROM event_log e
LEFT JOIN raw_orders o ON o.id = order_id
LEFT JOIN raw_customers c ON c.id = customer_id
WINDOW timeline AS (PARTITION BY run, order_id ORDER BY e.created_at NULLS LAST, e.id)
