WITH quoted AS (
    SELECT dataset AS region, read_iso_date(raw_date) AS week_of, arg_min(read_number(raw_value), place) AS price,
           'fuel' AS source
    FROM feed_items WHERE feed = 'fuel' AND week_of IS NOT NULL AND read_number(raw_value) IS NOT NULL GROUP BY ALL
)
SELECT region, week_of, 'DIESEL_' || replace(upper(split_part(region, ' (', 1)), ' ', '_') AS series_id,
       round(price, 3)::DECIMAL(18, 3) AS price_usd_per_gal, source
FROM (
    SELECT * FROM quoted
    UNION ALL
    SELECT 'National', observation_date, value, 'indicator' FROM clean_economic_indicators
    WHERE series_id = 'NATDIESEL' AND NOT EXISTS (SELECT 1 FROM quoted WHERE region = 'National')
)
