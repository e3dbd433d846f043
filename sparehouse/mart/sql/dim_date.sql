WITH days AS (
    SELECT date_key(d) AS date_key, d AS calendar_date, isodow(d)::INT AS day_of_week,
           date_trunc('week', d)::DATE AS week_start_date,
           strftime(d, '%m%d') IN ('0101', '0704', '1224', '1225')
               OR (month(d) = 5 AND isodow(d) = 1 AND month(d + 7) = 6)
               OR (month(d) = 9 AND isodow(d) = 1 AND month(d - 7) = 8)
               OR (month(d) = 11 AND isodow(d) = 4 AND (day(d) - 1) // 7 = 3) AS is_holiday,
           isodow(d) <= 5 AND NOT is_holiday AS is_business_day, day(d + 1) = 1 AS is_month_end,
           strftime(d, '%Y-%m') AS year_month, year(d) || '-Q' || quarter(d) AS year_quarter,
           CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) <= 5 THEN 'Spring'
                WHEN month(d) <= 8 THEN 'Summer' ELSE 'Fall' END AS season,
           month(d) BETWEEN 4 AND 10 AS is_construction_season
    FROM (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d)
    UNION ALL
    SELECT -1, DATE '1900-01-01', 0, DATE '1900-01-01', false, false, false, 'Unknown', 'Unknown', 'Unknown', false
)
SELECT *, (SELECT count(*) FROM clean_sales_lines
           WHERE if(year(order_timestamp) BETWEEN 2018 AND 2027, date_key(order_timestamp), -1) = days.date_key)
               AS sales_lines
FROM days
