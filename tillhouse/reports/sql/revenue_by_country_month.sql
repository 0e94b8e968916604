-- uses: sales
SELECT
    CASE grouping(country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month' ELSE 'total' END
        AS level,
    country, month, count(*) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
    sum(order_total) AS gross_revenue
FROM sales
LEFT JOIN raw_customers ON id = customer_id
GROUP BY CUBE (country, month)
HAVING count(*) > 0
