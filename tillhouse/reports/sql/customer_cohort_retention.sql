-- uses: customer_orders
SELECT
    cohort_month,
    date_diff('month', cohort_month, month) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(order_total) AS revenue
FROM customer_orders
JOIN (
    SELECT customer_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM customer_orders GROUP BY customer_id
) USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
