-- uses: ordered_lines
SELECT sold.*, reviewed.*, stocked.*
FROM (
    SELECT
        product_id, product_name, category_name,
        count(DISTINCT order_id) AS total_orders,
        sum(quantity)::BIGINT AS total_units_sold,
        sum(line_total) AS total_revenue,
        sum(line_cost) AS total_cost,
        sum(line_margin) AS total_margin,
        avg(unit_price) AS avg_selling_price,
        sum(if(status = 'completed', line_total, 0)) AS completed_revenue,
        sum(if(unit_price < current_price, line_total, 0)) AS discounted_revenue,
        coalesce(sum(quantity) FILTER (status = 'returned') / nullif(sum(quantity), 0), 0) AS return_rate
    FROM ordered_lines
    GROUP BY ALL
) AS sold,
LATERAL (
    SELECT
        count(*) AS review_count,
        avg(rating) AS avg_rating,
        count(*) FILTER (rating >= 4) AS positive_reviews,
        count(*) FILTER (rating <= 2) AS negative_reviews,
        count(*) FILTER (is_verified_purchase) AS verified_reviews
    FROM raw_reviews r WHERE r.product_id = sold.product_id
) AS reviewed,
LATERAL (
    SELECT
        coalesce(sum(quantity_on_hand::BIGINT - quantity_reserved), 0)::BIGINT AS inventory_available,
        coalesce(sum(quantity_reserved), 0)::BIGINT AS inventory_reserved,
        count(*) FILTER (quantity_on_hand <= reorder_point) > 0 AS needs_reorder
    FROM raw_inventory i WHERE i.product_id = sold.product_id
) AS stocked
