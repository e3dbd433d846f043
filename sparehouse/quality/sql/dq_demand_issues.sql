WITH compared AS (
    SELECT *, part_id IN (SELECT part_id FROM typed_parts) AS has_part,
           nullif(rtrim(raw.branch_id, ' '), '') IN (SELECT rtrim(branch_id, ' ') FROM branch_master) AS has_branch,
           (SELECT min(demand_id) FROM typed_demand AS o
            WHERE o.sales_order_id = d.sales_order_id AND o.so_line = d.so_line) AS lowest
    FROM typed_demand AS d
)
SELECT rule_id, row_no, coalesce(demand_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('E-DM-01', raw.sales_order_id, lowest, lowest < demand_id),
    ('E-DM-02', raw.qty_demanded, NULL, raw.qty_demanded IS NULL),
    ('E-DM-03', raw.part_id, NULL, has_part IS NOT TRUE),
    ('E-DM-04', raw.demand_date, NULL, (year(leading_iso_date(raw.demand_date)) >= 2000) IS NOT TRUE),
    ('E-DM-05', raw.qty_filled_from_stock, NULL, qty_filled_from_stock > qty_demanded),
    ('E-DM-06', raw.branch_id, NULL, has_branch IS NOT TRUE)
) AS checks (rule_id, shown, related, fails)
WHERE fails
