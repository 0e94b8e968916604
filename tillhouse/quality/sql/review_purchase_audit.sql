-- uses: ordered_lines
WITH reviews AS (
    SELECT
        r.*, purchases, first_purchase,
        row_number() OVER (PARTITION BY customer_id, product_id ORDER BY created_at NULLS LAST, id) AS turn
    FROM raw_reviews r,
    LATERAL (
        SELECT count(*) AS purchases, min(order_date) AS first_purchase
        FROM ordered_lines WHERE customer_id = r.customer_id AND product_id = r.product_id
    )
)
SELECT id AS review_id, finding, customer_id, product_id
FROM (
    SELECT *, 'verified_without_purchase' AS finding FROM reviews WHERE is_verified_purchase AND purchases = 0
    UNION ALL SELECT *, 'before_purchase' FROM reviews WHERE created_at::DATE < first_purchase
    UNION ALL SELECT *, 'repeat' FROM reviews WHERE turn > 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL
)
