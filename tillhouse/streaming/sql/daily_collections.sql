SELECT p.created_at::DATE AS payment_date, country, count(*) AS payment_count, ifnull(sum(amount), 0) AS collected
FROM raw_payments p
LEFT JOIN raw_orders o ON o.id = order_id
LEFT JOIN raw_customers c ON c.id = customer_id
WHERE p.status = 'success' AND p.created_at IS NOT NULL
GROUP BY ALL
