SELECT row_no, raw, read_id(raw.part_id) AS part_id, part_number_key(raw.part_number) AS number_key,
       CASE upper(trimmed(raw.part_category)) WHEN 'WS' THEN 'Wear Steel' WHEN 'RUNING GEAR' THEN 'Running Gear'
            ELSE trimmed(raw.part_category) END AS part_category,
       read_criticality(raw.criticality) AS criticality, read_money(raw.unit_cost_usd) AS unit_cost_usd,
       read_id(raw.primary_supplier_id) AS supplier_id, read_id(raw.primary_product_id) AS product_id
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM part_master) AS raw
