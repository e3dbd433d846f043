WITH compared AS (
    SELECT *, supplier_id IN (SELECT supplier_id FROM typed_suppliers) AS has_supplier,
           supplier_id IN (SELECT source_supplier_id FROM supplier_crosswalk AS x
                           WHERE x.supplier_id != source_supplier_id) AS is_absorbed,
           row_no = min(row_no) OVER (PARTITION BY po_number, po_line)
               AND count(*) OVER (PARTITION BY po_number, po_line) > 1 AS is_resent
    FROM typed_purchases
)
SELECT rule_id, row_no, coalesce(line_key, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('E-PO-01', po_number, line_key, line_key IS NOT NULL AND is_resent),
    ('E-PO-02', raw.supplier_id, NULL, has_supplier IS NOT TRUE),
    ('E-PO-03', raw.supplier_id, NULL, is_absorbed),
    ('E-PO-04', raw.promised_date, NULL, raw.promised_date IS NULL),
    ('E-PO-05', raw.promised_date, NULL, leading_iso_date(raw.promised_date) < leading_iso_date(raw.po_date)),
    ('E-PO-06', raw.qty_ordered, NULL, qty_ordered <= 0),
    ('E-PO-07', raw.unit_cost_usd, NULL, raw.unit_cost_usd IS NOT NULL AND read_number(raw.unit_cost_usd) IS NULL),
    ('E-PO-08', raw.line_status, NULL, upper(trimmed(raw.line_status)) = 'CLOSED' AND qty_received < qty_ordered),
    ('E-PO-09', raw.last_receipt_date, NULL, qty_received > 0 AND raw.last_receipt_date IS NULL)
) AS checks (rule_id, shown, related, fails)
WHERE fails
