-- uses: fct_orders
SELECT
    c.id AS customer_id, first_name || ' ' || last_name AS full_name, email, country, c.created_at AS customer_since,
    count(order_id) AS lifetime_orders,
    coalesce(sum(order_total), 0) AS lifetime_revenue,
    coalesce(sum(gross_margin), 0) AS lifetime_margin,
    coalesce(avg(order_total), 0) AS avg_order_value,
    coalesce(sum(total_quantity), 0)::BIGINT AS lifetime_items,
    count(DISTINCT strftime(order_date, '%Y-%m')) AS active_months,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    ['prospect', 'new', 'returning', 'returning', 'loyal'][1 + least(lifetime_orders, 4)] AS customer_segment,
    CASE
        WHEN lifetime_revenue <= 0 THEN 'none'
        WHEN lifetime_revenue < 500 THEN 'low'
        WHEN lifetime_revenue < 2000 THEN 'medium'
        ELSE 'high'
    END AS revenue_tier,
    DATE '2025-01-15' - last_order_date AS days_since_last_order
FROM raw_customers c
LEFT JOIN fct_orders o ON o.customer_id = c.id
GROUP BY c.id, first_name, last_name, email, country, c.created_at
