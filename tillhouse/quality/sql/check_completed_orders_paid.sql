SELECT id AS order_id, status AS order_status, NULL::VARCHAR AS payment_status
FROM raw_orders o
WHERE status = 'completed' AND NOT EXISTS (FROM raw_payments WHERE order_id = o.id AND status = 'success')
