-- uses: dim_dates, counted_orders
SELECT
    date_key, count(order_id) AS open_orders, ifnull(sum(order_total), 0) AS open_value,
    date_key - min(order_date) AS oldest_age_days
FROM dim_dates
LEFT JOIN (FROM counted_orders WHERE order_status IS DISTINCT FROM 'cancelled')
    ON order_date <= date_key AND ifnull(shipping_date, DATE '9999-12-31') > date_key
GROUP BY date_key
