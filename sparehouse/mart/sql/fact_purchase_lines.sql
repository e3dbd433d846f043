SELECT po_number, po_line, date_key(po_date) AS po_date_key, date_key(promised_date) AS promised_date_key,
       date_key(last_receipt_date) AS last_receipt_date_key, coalesce(branch_id, 'UNKNOWN') AS branch_id,
       coalesce(v.supplier_id, 'UNKNOWN') AS supplier_id, valid_from AS supplier_valid_from,
       coalesce(part_id, 'UNKNOWN') AS part_id, coalesce(order_type, 'Unknown') AS order_type, line_status,
       coalesce(o.qty_ordered, 0) AS qty_ordered, qty_received,
       if(o.qty_ordered > qty_received, o.qty_ordered - qty_received, 0) AS qty_open,
       coalesce(line_value_usd, 0) AS line_value_usd, lead_time_days AS planned_lead_time_days,
       CASE WHEN line_status = 'Closed' THEN (last_receipt_date - po_date)::INT END AS actual_lead_time_days,
       CASE WHEN line_status = 'Closed' THEN (last_receipt_date - promised_date)::INT END AS days_late,
       CASE WHEN line_status = 'Closed' AND promised_date IS NOT NULL THEN (days_late <= 0) IS TRUE END AS is_on_time
FROM clean_purchase_lines AS o
LEFT JOIN dim_supplier_history AS v ON v.supplier_id = o.supplier_id AND po_date BETWEEN valid_from AND valid_to
