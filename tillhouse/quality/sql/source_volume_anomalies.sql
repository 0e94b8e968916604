WITH arrivals AS (
    SELECT 'raw_orders' AS table_name, created_at::DATE AS day FROM raw_orders
    UNION ALL SELECT 'raw_payments', created_at::DATE FROM raw_payments
    UNION ALL SELECT 'raw_reviews', created_at::DATE FROM raw_reviews
    UNION ALL SELECT 'raw_order_events', created_at::DATE FROM raw_order_events
), compared AS (
    SELECT name, days.range::DATE AS date_key, weeks.range AS weeks_ago, ifnull(n, 0) AS n
    FROM unnest(['raw_orders', 'raw_payments', 'raw_reviews', 'raw_order_events']) AS growing (name)
    CROSS JOIN range(DATE '2024-01-01', DATE '2025-01-15', INTERVAL 1 DAY) AS days
    CROSS JOIN range(8) AS weeks
    LEFT JOIN (SELECT *, count(*) AS n FROM arrivals GROUP BY ALL)
        ON table_name = name AND day = days.range::DATE - 7 * weeks.range::INT
)
SELECT
    name AS table_name, date_key,
    max(n) FILTER (weeks_ago = 0) AS row_count, (median(n) FILTER (weeks_ago > 0))::BIGINT AS expected_rows,
    CASE
        WHEN expected_rows < 10 THEN 'skipped'
        WHEN 2 * row_count < expected_rows THEN 'low'
        WHEN row_count > 2 * expected_rows THEN 'high'
        ELSE 'pass'
    END AS status
FROM compared
GROUP BY name, date_key
