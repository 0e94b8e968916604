-- uses: ordered_lines
WITH RECURSIVE
    baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS support
        FROM (
            SELECT DISTINCT order_id, product_id FROM ordered_lines
            WHERE status = 'completed' AND product_id IN (SELECT id FROM raw_products)
        )
    ),
    links AS MATERIALIZED (
        SELECT a.product_id AS one, b.product_id AS other
        FROM baskets a JOIN baskets b USING (order_id)
        GROUP BY one, other, a.support, b.support
        HAVING count(*) >= 2 AND 10 * count(*) >= greatest(a.support, b.support)
    ),
    reached (product_id, member) AS (
        SELECT id, id FROM raw_products
        UNION
        SELECT product_id, other FROM reached JOIN links ON one = member
    )
SELECT product_id, min(member) AS family_id, count(*) AS family_size FROM reached GROUP BY product_id
