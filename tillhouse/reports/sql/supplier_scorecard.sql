-- uses: ordered_lines
SELECT
    s.id AS supplier_id, s.name AS supplier_name, is_active,
    (SELECT count(*) FROM raw_products p WHERE p.supplier_id = s.id) AS product_count,
    sold.*, reviewed.*,
    (
        SELECT ifnull(sum(quantity_on_hand * cost::DECIMAL(21, 2)), 0)
        FROM raw_inventory JOIN raw_products p ON p.id = product_id WHERE p.supplier_id = s.id
    ) AS stock_value
FROM raw_suppliers s,
LATERAL (
    SELECT
        count(DISTINCT order_id) AS orders_count, ifnull(sum(quantity), 0)::BIGINT AS units_sold,
        ifnull(sum(line_total), 0) AS revenue, ifnull(sum(line_margin), 0) AS margin,
        ifnull(sum(quantity) FILTER (status = 'returned') / nullif(sum(quantity), 0), 0) AS return_rate
    FROM ordered_lines line WHERE line.supplier_id = s.id
) AS sold,
LATERAL (
    SELECT count(*) AS review_count, avg(rating) AS avg_rating
    FROM raw_reviews JOIN raw_products p ON p.id = product_id WHERE p.supplier_id = s.id
) AS reviewed
