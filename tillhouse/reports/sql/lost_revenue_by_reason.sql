-- uses: event_fields, stg_order_items
SELECT *, ifnull(lost_revenue::DOUBLE / nullif(sum(lost_revenue) OVER (), 0)::DOUBLE, 0) AS revenue_share
FROM (
    SELECT event_type, reason, count(DISTINCT order_id) AS orders_count, ifnull(sum(line_total), 0) AS lost_revenue
    FROM (
        FROM event_fields WHERE event_type IN ('cancelled', 'refunded')
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at NULLS LAST, id) = 1
    )
    LEFT JOIN stg_order_items USING (order_id)
    GROUP BY ALL
)
