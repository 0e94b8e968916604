-- uses: ordered_lines
SELECT
    category_id,
    count(*) AS line_count,
    count(*) FILTER (depth > 0) AS discounted_lines,
    ifnull(sum(quantity * (current_price - unit_price)::DECIMAL(21, 2)) FILTER (depth > 0), 0) AS discount_given,
    avg(quantity) FILTER (depth > 0) AS avg_units_discounted,
    avg(quantity) FILTER (depth <= 0) AS avg_units_other,
    if(count(DISTINCT depth) > 1, regr_slope(quantity, depth), NULL) AS units_per_depth
FROM (
    SELECT *, ((current_price - unit_price) * 100)::BIGINT / (current_price * 100)::BIGINT AS depth
    FROM ordered_lines
    WHERE status = 'completed' AND quantity IS NOT NULL AND unit_price IS NOT NULL AND current_price > 0
)
GROUP BY category_id
