SELECT
    d AS date_key, year(d) AS year, quarter(d) AS quarter, month(d) AS month, weekofyear(d) AS week_of_year,
    dayofweek(d) AS day_of_week, dayofmonth(d) AS day_of_month,
    rpad(monthname(d), 9, ' ') AS month_name, rpad(dayname(d), 9, ' ') AS day_name,
    make_date(year(d), month(d), 1) AS first_day_of_month, last_day(d) AS last_day_of_month,
    make_date(year(d), 3 * quarter(d) - 2, 1) AS first_day_of_quarter, isodow(d) >= 6 AS is_weekend
FROM (SELECT range::DATE AS d FROM range(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))
