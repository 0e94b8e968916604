-- uses: ordered_lines
SELECT
    * EXCLUDE (overall),
    cumulative_revenue::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN (cumulative_revenue - revenue) * 5 < overall * 4 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 20 < overall * 19 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *, row_number() OVER ranking AS sales_rank, sum(revenue) OVER ranking AS cumulative_revenue,
        sum(revenue) OVER () AS overall
    FROM (
        SELECT product_id, sum(line_total) AS revenue FROM ordered_lines
        WHERE status = 'completed' AND product_id IN (SELECT id FROM raw_products)
        GROUP BY product_id HAVING revenue > 0
    )
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
