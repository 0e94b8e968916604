-- The rows of the check report that fail.
-- uses: check_unique, check_not_null, check_accepted_values, check_relationships, check_accepted_range
-- uses: check_completed_orders_paid
SELECT *, count(*) AS failures, 'fail' AS status
FROM (
    SELECT 'unique', relation, column_name FROM check_unique
    UNION ALL SELECT 'not_null', relation, column_name FROM check_not_null
    UNION ALL SELECT 'accepted_values', relation, column_name FROM check_accepted_values
    UNION ALL SELECT 'relationships', relation, column_name FROM check_relationships
    UNION ALL SELECT 'accepted_range', relation, column_name FROM check_accepted_range
    UNION ALL SELECT 'completed_orders_paid', 'stg_orders', 'order_id' FROM check_completed_orders_paid
) AS violations (check_kind, relation, column_name)
GROUP BY ALL
