WITH models AS (
    SELECT product_id, product_name, product_category_name, product_family_name, business_segment
    FROM clean_products JOIN clean_product_categories AS c USING (product_category_id)
    JOIN clean_product_families AS f ON f.product_family_id = c.product_family_id
)
SELECT part_id, row_number() OVER (ORDER BY part_id) AS part_key, part_number,
       coalesce(p.part_category, 'Unknown') AS part_category, coalesce(p.criticality, 'Unknown') AS criticality,
       unit_cost_usd, primary_supplier_id, product_name AS primary_model_name, product_category_name,
       product_family_name, business_segment, service_level_target, priority IS NOT NULL AS is_critical_part,
       priority AS critical_priority, scope AS critical_scope
FROM clean_parts AS p
LEFT JOIN models ON product_id = primary_product_id
LEFT JOIN clean_inventory_policy USING (part_category, criticality)
LEFT JOIN clean_critical_parts USING (part_id)
UNION ALL
SELECT 'UNKNOWN', -1, 'UNKNOWN', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, false, NULL, NULL
