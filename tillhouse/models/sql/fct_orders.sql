-- uses: counted_orders, int_order_items_enriched
SELECT
    o.order_id, o.* EXCLUDE (order_id, created_at, month),
    paid.payment_method, payment_method_label, is_digital AS is_digital_payment, payment_status,
    category_count, discounted_items, coalesce(cost, 0) AS total_cost, coalesce(margin, 0) AS gross_margin,
    margin::DOUBLE / order_total::DOUBLE AS margin_pct, o.created_at
FROM counted_orders o
JOIN (
    SELECT
        order_id, count(DISTINCT category_name), count(*) FILTER (unit_price < current_price),
        sum(line_cost), sum(line_margin)
    FROM int_order_items_enriched GROUP BY order_id
) AS lines (order_id, category_count, discounted_items, cost, margin) ON lines.order_id = o.order_id
LEFT JOIN (SELECT order_id, max(method), max(status) FROM raw_payments GROUP BY order_id)
    AS paid (order_id, payment_method, payment_status) ON paid.order_id = o.order_id
LEFT JOIN payment_methods known ON known.payment_method = paid.payment_method
