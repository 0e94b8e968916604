SELECT * RENAME (id AS payment_id, method AS payment_method, status AS payment_status) FROM raw_payments
