-- uses: dim_dates, dim_customers, dim_products, fct_orders, fct_reviews, fct_order_events
-- uses: fct_daily_sales, monthly_revenue
SELECT mart, row_count, ifnull(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'dim_dates', count(*), sum(day_of_month::DECIMAL(38, 2)) FROM dim_dates
    UNION ALL SELECT 'dim_customers', count(*), sum(lifetime_revenue) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), sum(lifetime_revenue) FROM dim_products
    UNION ALL SELECT 'fct_orders', count(*), sum(order_total) FROM fct_orders
    UNION ALL SELECT 'fct_reviews', count(*), sum(rating::DECIMAL(38, 2)) FROM fct_reviews
    UNION ALL SELECT 'fct_order_events', count(*), sum(event_sequence::DECIMAL(38, 2)) FROM fct_order_events
    UNION ALL SELECT 'fct_daily_sales', count(*), sum(gross_revenue) FROM fct_daily_sales
    UNION ALL SELECT 'monthly_revenue', count(*), sum(gross_revenue) FROM monthly_revenue
) AS marts (mart, row_count, total)
