-- Ids are unique in the source and every mart has one row per key, which leaves two columns.
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_customers', 'email', email FROM raw_customers
    UNION ALL SELECT 'stg_categories', 'category_name', name FROM raw_categories
) AS cells (relation, column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
