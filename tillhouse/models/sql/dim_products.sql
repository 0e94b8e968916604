-- uses: int_product_performance
SELECT
    p.id AS product_id, p.name AS product_name, price AS current_price, cost AS unit_cost, price - cost AS unit_margin,
    own.id AS category_id, own.name AS category_name, parent.name AS parent_category_name,
    s.id AS supplier_id, s.name AS supplier_name, s.country AS supplier_country, s.is_active AS supplier_is_active,
    ifnull(total_orders, 0) AS lifetime_orders, ifnull(total_units_sold, 0) AS lifetime_units_sold,
    ifnull(total_revenue, 0) AS lifetime_revenue, ifnull(total_margin, 0) AS lifetime_margin,
    avg_selling_price, ifnull(completed_revenue, 0) AS completed_revenue, return_rate,
    ifnull(review_count, 0) AS review_count, avg_rating,
    ifnull(positive_reviews, 0) AS positive_reviews, ifnull(negative_reviews, 0) AS negative_reviews,
    available AS inventory_available, on_hand AS inventory_on_hand, reserved AS inventory_reserved,
    if(available = 0, 'out_of_stock', if(available < 10, 'low_stock', 'in_stock')) AS stock_status,
    CASE
        WHEN avg_rating IS NULL THEN 'no_reviews'
        WHEN avg_rating < 3 THEN 'poor'
        WHEN avg_rating < 4 THEN 'average'
        WHEN avg_rating < 4.5 THEN 'good'
        ELSE 'excellent'
    END AS rating_tier,
    p.created_at AS product_created_at
FROM raw_products p
LEFT JOIN raw_categories own ON own.id = p.category_id
LEFT JOIN raw_categories parent ON parent.id = own.parent_category_id
LEFT JOIN raw_suppliers s ON s.id = p.supplier_id
LEFT JOIN int_product_performance sold ON sold.product_id = p.id,
LATERAL (
    SELECT
        ifnull(sum(quantity_on_hand::BIGINT - quantity_reserved), 0)::BIGINT AS available,
        ifnull(sum(quantity_on_hand), 0)::BIGINT AS on_hand,
        ifnull(sum(quantity_reserved), 0)::BIGINT AS reserved
    FROM raw_inventory i WHERE i.product_id = p.id
)
