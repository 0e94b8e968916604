-- Orders and revenue only grow, so a customer never returns to an earlier segment and tier.
-- uses: customer_orders
SELECT
    customer_id,
    min(order_date) AS valid_from,
    lead(min(order_date)) OVER (PARTITION BY customer_id ORDER BY min(order_date)) AS valid_to,
    if(placed = 1, 'new', if(placed <= 3, 'returning', 'loyal')) AS customer_segment,
    if(spent < 500, 'low', if(spent < 2000, 'medium', 'high')) AS revenue_tier
FROM (
    SELECT customer_id, order_date, count(*) OVER so_far AS placed, sum(order_total) OVER so_far AS spent
    FROM customer_orders
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
)
GROUP BY customer_id, customer_segment, revenue_tier
