SELECT row_no, raw, record_type,
       read_id(raw.product_family_id) AS family_id,
       read_id(raw.product_category_id) AS category_id,
       read_id(raw.product_id) AS product_id,
       CASE upper(trimmed(raw.product_family_name))
            WHEN 'ROAD WORKS' THEN 'Surfacing' WHEN 'STANDBY POW.' THEN 'Standby Power'
            ELSE trimmed(raw.product_family_name) END AS family_name,
       CASE upper(trimmed(raw.product_category_name))
            WHEN 'TRACKED DIGGERS' THEN 'Crawler Diggers' WHEN 'BP' THEN 'Boom Platforms'
            WHEN 'GENSETS (DIESEL)' THEN 'Diesel Gensets' ELSE trimmed(raw.product_category_name) END AS category_name,
       model_name_key(raw.product_name) AS model_key,
       read_criticality(raw.criticality) AS criticality
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM product_hierarchy) AS raw
