-- uses: ordered_lines
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM ordered_lines WHERE status = 'completed' AND product_id NOT NULL)
)
SELECT
    *,
    orders_together / orders_a AS confidence_a_to_b,
    orders_together / orders_b AS confidence_b_to_a,
    (SELECT count(DISTINCT order_id) FROM baskets) * orders_together / (orders_a * orders_b) AS lift
FROM (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
        a.support AS orders_a, b.support AS orders_b
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
