WITH lines AS (
    SELECT o.* REPLACE (
        b.survivor AS branch_id, x.part_id AS part_id, coalesce(s.supplier_id, p.primary_supplier_id) AS supplier_id,
        if(qty_ordered > 0, qty_ordered, round((line_value_usd * 100) / nullif(o.unit_cost_usd * 100, 0))::BIGINT)
            AS qty_ordered,
        coalesce(r.arrived, 0)::BIGINT AS qty_received, r.arrived_on AS last_receipt_date)
    FROM (SELECT DISTINCT ON (po_number, po_line) * FROM typed_purchases WHERE line_key IS NOT NULL ORDER BY row_no)
        AS o
    LEFT JOIN branch_survivors AS b ON b.source_id = o.branch_id
    LEFT JOIN supplier_crosswalk AS s ON s.source_supplier_id = o.supplier_id
    LEFT JOIN part_crosswalk AS x ON x.source_part_id = o.part_id
    LEFT JOIN clean_parts AS p ON p.part_id = x.part_id
    LEFT JOIN (
        SELECT po_number, po_line, sum(qty_received) AS arrived, max(receipt_date) AS arrived_on
        FROM clean_receipt_lines GROUP BY ALL
    ) AS r ON r.po_number = o.po_number AND r.po_line = o.po_line
)
SELECT po_number, po_line, po_date, branch_id, supplier_id, part_id, qty_ordered, raw.unit_of_measure, unit_cost_usd,
       try_cast(qty_ordered * unit_cost_usd AS DECIMAL(28, 2)) AS line_value_usd, order_type,
       CASE WHEN promised_date >= po_date THEN promised_date
            WHEN order_type = 'Emergency' AND upper(supplier_type) LIKE 'OEM%' THEN po_date + 1
            ELSE po_date + lead_time_days END AS promised_date,
       qty_received, last_receipt_date,
       CASE WHEN qty_received >= qty_ordered THEN 'Closed' WHEN qty_received > 0 THEN 'Partially Received'
            ELSE 'Open' END AS line_status
FROM lines LEFT JOIN clean_suppliers USING (supplier_id)
