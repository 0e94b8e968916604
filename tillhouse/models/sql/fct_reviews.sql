-- uses: ordered_lines
SELECT *, reviewed_at::DATE - first_purchase_date AS days_since_purchase
FROM (
    SELECT
        r.id AS review_id, product_id, p.name AS product_name,
        (SELECT name FROM raw_categories WHERE id = p.category_id) AS product_category,
        customer_id,
        (SELECT first_name || ' ' || last_name FROM raw_customers WHERE id = r.customer_id) AS customer_name,
        rating, title AS review_title, body AS review_body, is_verified_purchase, r.created_at AS reviewed_at,
        if(rating >= 4, 'positive', if(rating = 3, 'neutral', 'negative')) AS sentiment,
        if(rating = 5, 'promoter', if(rating IN (3, 4), 'passive', 'detractor')) AS nps_category,
        length(body) AS review_length,
        if(review_length > 500, 'detailed', if(review_length > 100, 'moderate', 'brief')) AS review_depth,
        (
            SELECT min(order_date) FROM ordered_lines
            WHERE customer_id = r.customer_id AND product_id = r.product_id
        ) AS first_purchase_date
    FROM raw_reviews r
    LEFT JOIN raw_products p ON p.id = r.product_id
)
