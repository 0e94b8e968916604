SELECT id AS customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, country, created_at
FROM raw_customers
