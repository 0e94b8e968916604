-- uses: stg_orders, stg_order_items
SELECT
    customer_id, o.order_id, order_status, order_date, shipping_date, days_to_ship,
    item_count, total_quantity, order_total, amount_paid, order_total - amount_paid AS amount_outstanding, created_at
FROM stg_orders o,
    LATERAL (
        SELECT count(*), coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(line_total), 0)
        FROM stg_order_items i WHERE i.order_id = o.order_id
    ) AS lines (item_count, total_quantity, order_total),
    LATERAL (
        SELECT coalesce(sum(amount), 0) FROM raw_payments p WHERE p.order_id = o.order_id AND p.status = 'success'
    ) AS paid (amount_paid)
