WITH readings (driver_type, driver_id, month, value) AS (
    SELECT 'indicator', series_id, date_trunc('month', observation_date), avg(value)
    FROM clean_economic_indicators GROUP BY ALL
    UNION ALL SELECT 'fuel', region, date_trunc('month', week_of), avg(price_usd_per_gal)
    FROM clean_fuel_prices GROUP BY ALL
    UNION ALL SELECT 'storm', state_code, date_trunc('month', begin_datetime), count(*)
    FROM clean_storm_events GROUP BY ALL
), demanded AS (
    SELECT coalesce(part_category, 'Unknown') AS part_category, date_trunc('month', demand_date) AS month,
           sum(qty_demanded) AS qty
    FROM clean_demand_lines LEFT JOIN clean_parts USING (part_id)
    WHERE demand_date BETWEEN '2024-01-01' AND '2026-09-30' GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT driver_type, driver_id FROM readings), (SELECT DISTINCT part_category FROM demanded),
                  range(4) AS lags (lag_months),
                  generate_series(DATE '2024-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) AS months (month)
), pairs AS (
    SELECT g.*, value, if(value IS NULL, NULL, coalesce(qty, 0)) AS qty
    FROM grid AS g LEFT JOIN demanded USING (part_category, month)
    LEFT JOIN readings AS r ON (r.driver_type, r.driver_id) = (g.driver_type, g.driver_id)
                           AND r.month = g.month - to_months(lag_months::INT)
)
SELECT driver_type, driver_id, part_category, lag_months::INT AS lag_months, count(value) AS months,
       CASE WHEN months >= 12 AND min(value) < max(value) AND min(qty) < max(qty)
            THEN if(abs(corr(value, qty)) <= 1e-9, 0, corr(value, qty)) END AS correlation
FROM pairs GROUP BY 1, 2, 3, 4
