-- The labels that marts derive can't leave their lists, which leaves the source's own codes.
-- uses: counted_orders
SELECT relation, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'stg_orders', 'order_status', status FROM raw_orders
    UNION ALL SELECT 'fct_orders', 'order_status', order_status FROM counted_orders
    UNION ALL SELECT 'stg_payments', 'payment_method', method FROM raw_payments
    UNION ALL SELECT 'stg_payments', 'payment_status', status FROM raw_payments
    UNION ALL SELECT 'stg_order_events', 'event_type', event_type FROM raw_order_events
) AS cells (relation, column_name, value)
JOIN (
    VALUES
        ('order_status', ['completed', 'processing', 'returned', 'cancelled']),
        ('payment_method', ['credit_card', 'debit_card', 'paypal', 'bank_transfer', 'cash_on_delivery']),
        ('payment_status', ['success', 'pending', 'failed', 'refunded']),
        ('event_type', [
            'placed', 'confirmed', 'processing', 'shipped', 'out_for_delivery', 'delivered', 'cancelled', 'refunded'
        ])
) AS lists (column_name, accepted) USING (column_name)
WHERE value IS NOT NULL AND NOT list_contains(accepted, value)
GROUP BY ALL
