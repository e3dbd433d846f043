SELECT row_no, raw, read_id(raw.po_number) AS po_number, read_int(raw.po_line) AS po_line,
       read_id(raw.po_number) || '-' || read_int(raw.po_line) AS line_key,
       read_date(raw.po_date) AS po_date, read_id(raw.branch_id) AS branch_id,
       read_id(raw.supplier_id) AS supplier_id, read_id(raw.part_id) AS part_id,
       read_int(raw.qty_ordered) AS qty_ordered, read_money(raw.unit_cost_usd) AS unit_cost_usd,
       read_money(raw.line_value_usd) AS line_value_usd,
       MAP {'STOCK': 'Stock', 'EMERGENCY': 'Emergency'}[upper(trimmed(raw.order_type))] AS order_type,
       read_date(raw.promised_date) AS promised_date, read_int(raw.qty_received) AS qty_received,
       read_date(raw.last_receipt_date) AS last_receipt_date
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM purchase_orders) AS raw
