SELECT row_no, loaded_at, raw, read_id(raw.supplier_id) AS supplier_id, name_key(raw.supplier_name) AS name_key,
       upper(trimmed(raw.city)) AS city_key,
       CASE WHEN upper(trimmed(raw.supplier_tier)) IN ('TIER 1', 'T1', '1') THEN 'Tier 1'
            WHEN upper(trimmed(raw.supplier_tier)) = 'TIER 2' THEN 'Tier 2'
            WHEN upper(trimmed(raw.supplier_tier)) IN ('TIER 3', 'TIER-3') THEN 'Tier 3' END AS tier,
       regexp_replace(trimmed(raw.lead_time_days), ' days?$', '') AS days_text,
       CASE WHEN read_number(days_text) < 10000 THEN try_cast(trunc(read_number(days_text)) AS INT) END AS lead_days,
       read_number(raw.on_time_delivery_pct) AS on_time
FROM (SELECT row_no, loaded_at, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM supplier_master) AS raw
