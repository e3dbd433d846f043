SELECT gr_number, gr_line, date_key(receipt_date) AS receipt_date_key, coalesce(branch_id, 'UNKNOWN') AS branch_id,
       coalesce(v.supplier_id, 'UNKNOWN') AS supplier_id, valid_from AS supplier_valid_from,
       coalesce(part_id, 'UNKNOWN') AS part_id, po_number, po_line, coalesce(r.qty_received, 0) AS qty_received,
       coalesce(qty_accepted, 0) AS qty_accepted, coalesce(qty_rejected, 0) AS qty_rejected,
       coalesce(r.unit_cost_usd, 0) AS unit_cost_usd,
       coalesce(r.qty_received * r.unit_cost_usd, 0)::DECIMAL(28, 2) AS received_value_usd
FROM clean_receipt_lines AS r
LEFT JOIN dim_supplier_history AS v ON v.supplier_id = r.supplier_id AND receipt_date BETWEEN valid_from AND valid_to
