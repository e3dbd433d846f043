SELECT row_no, raw, read_id(raw.branch_id) AS branch_id, branch_name_key(raw.branch_name) AS name_key,
       CASE WHEN upper(trimmed(raw.region)) LIKE 'EAST%' THEN 'East'
            ELSE MAP {'NORTH': 'North', 'CENTRAL': 'Central', 'SOUTHWEST': 'Southwest'}[upper(trimmed(raw.region))]
       END AS region,
       read_state(raw.state) AS state, read_date(raw.open_date) AS open_date, read_flag(raw.is_active) AS is_active
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM branch_master) AS raw
