SELECT
    id AS payment_id, order_id, amount, method AS payment_method,
    lag(id) OVER same_charge AS previous_payment_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER same_charge)) / 1e6 AS seconds_apart
FROM raw_payments
WHERE status = 'success' AND order_id NOT NULL AND amount NOT NULL AND method NOT NULL AND created_at NOT NULL
WINDOW same_charge AS (PARTITION BY order_id, amount, method ORDER BY created_at, id)
QUALIFY seconds_apart <= 600
