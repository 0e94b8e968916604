-- uses: ordered_lines
SELECT
    category_id, month,
    row_number() OVER (PARTITION BY category_id, month ORDER BY revenue DESC, product_id) AS sales_rank,
    category_name, product_id, product_name, revenue, units_sold
FROM (
    SELECT
        category_id, category_name, product_id, product_name, date_trunc('month', order_date)::DATE AS month,
        ifnull(sum(line_total), 0) AS revenue, ifnull(sum(quantity), 0)::BIGINT AS units_sold
    FROM ordered_lines
    WHERE status = 'completed' AND order_date IS NOT NULL AND category_id IN (SELECT id FROM raw_categories)
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
