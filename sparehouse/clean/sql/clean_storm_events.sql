WITH cells AS (
    SELECT file_path, place, unnest(csv_fields(header)) AS name, nullif(unnest(csv_fields(line)), '') AS value
    FROM (SELECT * FROM feed_files WHERE feed = 'storm' AND status = 'ok'),
         unnest(lines[2:]) WITH ORDINALITY AS records (line, place)
), events AS (
    PIVOT cells ON name IN (
        'EVENT_ID', 'EPISODE_ID', 'STATE', 'CZ_NAME', 'CZ_TYPE', 'EVENT_TYPE', 'BEGIN_DATE_TIME', 'END_DATE_TIME',
        'INJURIES_DIRECT', 'INJURIES_INDIRECT', 'DEATHS_DIRECT', 'DEATHS_INDIRECT', 'DAMAGE_PROPERTY',
        'DAMAGE_CROPS', 'MAGNITUDE'
    ) USING first(value)
)
SELECT read_int(e.event_id) AS event_id, read_int(e.episode_id) AS episode_id, read_state(e.state) AS state_code,
       array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(lower(cz_name), '\pL+|\PL')], '')
           AS county_or_zone,
       CASE cz_type WHEN 'C' THEN 'County' WHEN 'Z' THEN 'Forecast Zone' WHEN 'M' THEN 'Marine' END AS zone_type,
       e.event_type AS event_type,
       read_storm_time(begin_date_time) AS begin_datetime, read_storm_time(end_date_time) AS end_datetime,
       coalesce(read_int(injuries_direct) + read_int(injuries_indirect), 0) AS injuries,
       coalesce(read_int(deaths_direct) + read_int(deaths_indirect), 0) AS deaths,
       read_damage(damage_property) AS property_damage_usd, read_damage(damage_crops) AS crop_damage_usd,
       try_cast(round(read_number(e.magnitude), 2) AS DECIMAL(14, 2)) AS magnitude
FROM events AS e
WHERE read_int(e.event_id) IS NOT NULL AND state_code IN ('AD', 'BK', 'CV', 'DR')
QUALIFY row_number() OVER (PARTITION BY read_int(e.event_id) ORDER BY file_path, place) = 1
