-- uses: customer_orders
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM (
    SELECT
        customer_id, DATE '2025-01-15' - max(order_date) AS recency_days, count(*) AS frequency,
        sum(order_total) AS monetary
    FROM customer_orders
    GROUP BY customer_id
)
