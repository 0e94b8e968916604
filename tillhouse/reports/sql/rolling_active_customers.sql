-- uses: dim_dates, customer_orders
SELECT
    date_key AS sale_date,
    count(DISTINCT customer_id) FILTER (order_date > date_key - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    count(DISTINCT customer_id) FILTER (first_sale = date_key) AS new_customers
FROM dim_dates
LEFT JOIN (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_sale
    FROM customer_orders WHERE order_status = 'completed'
) ON order_date BETWEEN date_key - 29 AND date_key
GROUP BY date_key
