-- uses: category_paths, ordered_lines
WITH subtrees AS (SELECT unnest(path_ids) AS top_id, category_id FROM category_paths)
SELECT
    c.id AS category_id, c.name AS category_name,
    (SELECT count(*) FROM subtrees WHERE top_id = c.id) AS category_count,
    (SELECT count(*) FROM subtrees JOIN raw_products USING (category_id) WHERE top_id = c.id) AS product_count,
    sold.*
FROM raw_categories c,
LATERAL (
    SELECT
        count(DISTINCT order_id) AS orders_count, ifnull(sum(quantity), 0)::BIGINT AS units_sold,
        ifnull(sum(line_total), 0) AS revenue, ifnull(sum(line_total) FILTER (category_id = top_id), 0) AS own_revenue
    FROM subtrees JOIN ordered_lines USING (category_id)
    WHERE top_id = c.id AND status = 'completed'
) AS sold
