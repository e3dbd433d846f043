SELECT survivor AS product_family_id, name AS product_family_name, code AS product_family_code,
       segment AS business_segment, max(raw.planning_owner) AS planning_owner,
       coalesce(bool_or(read_flag(raw.is_active) = 'Y'), false) AS is_active,
       string_agg(family_id, ', ' ORDER BY family_id) AS source_family_ids
FROM family_records WHERE code IS NOT NULL GROUP BY ALL
