SELECT id AS alert_id, dataset AS state_code, safe[1] AS event, safe[2] AS severity, safe[3] AS urgency,
       safe[4] AS headline, safe[5] AS area_desc,
       read_utc_time(effective) AS effective_utc, read_utc_time(expires) AS expires_utc
FROM (
    SELECT id, dataset, json_extract_string(properties, 'effective') AS effective,
           json_extract_string(properties, 'expires') AS expires,
           [if(t[1] IN ('=', '+', '-', '@'), '''' || t, t)
            FOR t IN json_extract_string(properties, ['event', 'severity', 'urgency', 'headline', 'areaDesc'])] AS safe
    FROM latest_alerts WHERE NOT is_test
)
