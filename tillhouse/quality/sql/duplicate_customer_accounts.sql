SELECT
    id AS customer_id,
    email_key,
    first_value(id) OVER (PARTITION BY email_key ORDER BY created_at NULLS LAST, id) AS main_customer_id,
    count(*) OVER (PARTITION BY email_key) AS accounts,
    own_orders,
    (sum(own_orders) OVER (PARTITION BY email_key))::BIGINT AS group_orders
FROM (
    SELECT
        *, lower(trim(email, ' ')) AS email_key,
        (SELECT count(*) FROM raw_orders WHERE customer_id = c.id) AS own_orders
    FROM raw_customers c
)
WHERE email_key <> ''
QUALIFY accounts > 1
