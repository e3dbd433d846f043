SELECT gr_number, gr_line, receipt_date, po_number, po_line, b.survivor AS branch_id, s.supplier_id, p.part_id,
       qty_accepted + qty_rejected AS qty_received, qty_accepted, qty_rejected, unit_cost_usd, raw.rejection_reason
FROM repaired_receipts AS r
LEFT JOIN branch_survivors AS b ON b.source_id = r.branch_id
LEFT JOIN supplier_crosswalk AS s ON s.source_supplier_id = r.supplier_id
LEFT JOIN part_crosswalk AS p ON p.source_part_id = r.part_id
WHERE held_for IS NULL
