-- uses: dim_dates, fct_orders
WITH days AS (
    SELECT
        date_key AS sale_date,
        count(order_id) AS orders_count,
        count(DISTINCT customer_id) AS unique_customers,
        ifnull(sum(order_total), 0) AS gross_revenue,
        ifnull(sum(amount_paid), 0) AS collected_revenue,
        ifnull(sum(gross_margin), 0) AS gross_margin,
        ifnull(sum(total_quantity), 0)::BIGINT AS items_sold,
        ifnull(avg(order_total), 0) AS avg_order_value
    FROM dim_dates
    LEFT JOIN fct_orders ON order_date = date_key AND order_status = 'completed'
    GROUP BY date_key
)
SELECT
    *,
    (SELECT sum(gross_revenue) FROM days WHERE this.sale_date - sale_date BETWEEN 0 AND 6) AS rolling_7d_revenue,
    (SELECT avg(orders_count) FROM days WHERE this.sale_date - sale_date BETWEEN 0 AND 6) AS rolling_7d_avg_orders,
    (SELECT sum(gross_revenue) FROM days WHERE sale_date <= this.sale_date) AS cumulative_revenue
FROM days this
