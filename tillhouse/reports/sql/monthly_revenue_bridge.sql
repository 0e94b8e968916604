-- Amounts are whole cents until the end, so that rounding is exact.
-- uses: sales
WITH sold AS (
    SELECT product_id, month, sum(quantity) AS units, (100 * sum(quantity * unit_price::DECIMAL(20, 2)))::HUGEINT AS cents
    FROM raw_order_items JOIN sales USING (order_id)
    WHERE month NOT NULL AND quantity NOT NULL AND unit_price NOT NULL
    GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month FROM sales
), compared AS (
    SELECT
        months.month,
        ifnull(sum(units) FILTER (sold.month = months.month), 0) AS q,
        ifnull(sum(cents) FILTER (sold.month = months.month), 0) AS r,
        ifnull(sum(units) FILTER (sold.month < months.month), 0) AS q0,
        ifnull(sum(cents) FILTER (sold.month < months.month), 0) AS r0
    FROM months LEFT JOIN sold ON sold.month BETWEEN months.month - INTERVAL 1 MONTH AND months.month
    GROUP BY months.month, product_id
), effects AS (
    SELECT *, q > 0 AND q0 > 0 AS continued,
        if(continued, sign((q - q0) * r0) * ((2 * abs((q - q0) * r0) + q0) // (2 * q0)), 0) AS volume
    FROM compared
)
SELECT
    month, sum(r0) * 0.01 AS previous_revenue, sum(r) * 0.01 AS gross_revenue, sum(volume) * 0.01 AS volume_effect,
    sum(if(continued, r - r0 - volume, 0)) * 0.01 AS price_effect,
    sum(if(NOT continued AND q > 0, r - r0, 0)) * 0.01 AS started_effect,
    sum(if(q <= 0, r - r0, 0)) * 0.01 AS stopped_effect
FROM effects
GROUP BY month
