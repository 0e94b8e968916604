SELECT p.id AS payment_id, order_id, customer_id, amount, o.created_at AS ordered_at, p.created_at AS paid_at
FROM raw_payments p
JOIN raw_orders o ON o.id = order_id
WHERE p.status = 'success'
    AND p.created_at BETWEEN o.created_at - INTERVAL 24 HOURS AND o.created_at + INTERVAL 24 HOURS
