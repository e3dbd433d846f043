SELECT row_no, raw, read_id(raw.equipment_id) AS equipment_id, upper(trimmed(raw.serial_number)) AS serial_number,
       read_id(raw.product_id) AS product_id, read_id(raw.product_category_id) AS category_id,
       read_int(raw.model_year) AS model_year, read_int(raw.service_meter_hours) AS meter_hours,
       CASE WHEN trimmed(raw.serial_number) IS NOT NULL
            THEN min(read_id(raw.equipment_id)) OVER (PARTITION BY upper(trimmed(raw.serial_number))) END
                AS first_holder
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM equipment_master) AS raw
