-- uses: fct_orders
SELECT
    month, total_orders, unique_customers, gross_revenue, collected_revenue, total_margin,
    gross_revenue::DOUBLE / total_orders AS avg_order_value, items_sold,
    total_margin::DOUBLE / gross_revenue::DOUBLE AS margin_pct
FROM (
    SELECT
        date_trunc('month', order_date)::DATE, count(*), count(DISTINCT customer_id),
        sum(order_total), sum(amount_paid), sum(gross_margin), sum(total_quantity)::BIGINT
    FROM fct_orders
    WHERE order_status = 'completed'
    GROUP BY ALL
) AS months (month, total_orders, unique_customers, gross_revenue, collected_revenue, total_margin, items_sold)
