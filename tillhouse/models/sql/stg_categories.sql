SELECT id AS category_id, name AS category_name, parent_category_id, description AS category_description, created_at
FROM raw_categories
