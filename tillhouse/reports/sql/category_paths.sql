WITH RECURSIVE walks AS (
    SELECT id AS category_id, [id] AS path_ids, [name] AS path_names, parent_category_id AS next_id FROM raw_categories
    UNION ALL
    SELECT category_id, [id] || path_ids, [name] || path_names, parent_category_id
    FROM walks JOIN raw_categories ON id = next_id AND NOT list_contains(path_ids, id)
)
SELECT
    category_id,
    CASE WHEN next_id IS NULL THEN 'rooted' WHEN list_contains(path_ids, next_id) THEN 'loop' ELSE 'missing_parent' END
        AS outcome,
    if(next_id IS NULL, path_ids[1], NULL) AS root_id,
    len(path_ids) - 1 AS depth,
    path_ids,
    path_names
FROM walks
QUALIFY len(path_ids) = max(len(path_ids)) OVER (PARTITION BY category_id)
