SELECT
    id AS order_id, customer_id, status AS order_status, order_date, shipping_date,
    shipping_date - order_date AS days_to_ship, created_at
FROM raw_orders
