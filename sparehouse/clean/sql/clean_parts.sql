WITH bought AS (
    SELECT x.part_id, s.supplier_id, po_date, unit_cost_usd, row_no
    FROM typed_purchases AS o JOIN part_crosswalk AS x ON x.source_part_id = o.part_id
    LEFT JOIN supplier_crosswalk AS s ON s.source_supplier_id = o.supplier_id
)
SELECT part_id, part_number, part_description,
       coalesce(own.part_category,
                (SELECT p.part_category FROM part_records AS p
                 WHERE p.part_description = own.part_description AND p.part_category IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS part_category,
       coalesce(own.criticality,
                (SELECT p.criticality FROM part_records AS p
                 WHERE p.part_description = own.part_description AND p.criticality IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS criticality,
       coalesce(abs(nullif(own.unit_cost_usd, 0)),
                (SELECT b.unit_cost_usd FROM bought AS b
                 WHERE b.part_id = own.part_id AND year(po_date) = 2026 AND b.unit_cost_usd > 0
                 ORDER BY po_date DESC, b.row_no LIMIT 1)) AS unit_cost_usd,
       if(upper(trimmed(raw.unit_of_measure)) IN ('EACH', 'EA.', 'PC', 'EA'), 'EA', trimmed(raw.unit_of_measure))
           AS unit_of_measure,
       coalesce((SELECT s.supplier_id FROM supplier_crosswalk AS s WHERE s.source_supplier_id = own.supplier_id),
                (SELECT b.supplier_id FROM bought AS b WHERE b.part_id = own.part_id AND b.supplier_id IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS primary_supplier_id,
       (SELECT survivor FROM product_records AS p WHERE p.product_id = own.product_id) AS primary_product_id,
       coalesce(read_flag(raw.reman_available) = 'Y', false) AS reman_available,
       read_date(raw.created_date) AS created_date, coalesce(read_flag(raw.is_active) = 'Y', false) AS is_active
FROM part_records AS own WHERE part_id IN (SELECT part_id FROM part_crosswalk)
