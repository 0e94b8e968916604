SELECT * RENAME (id AS review_id, title AS review_title, body AS review_body, created_at AS reviewed_at)
FROM raw_reviews
