WITH compared AS (
    SELECT *, po_number IN (SELECT po_number FROM typed_purchases) AS has_order,
           sum(if(is_doubled, NULL, qty_received)) OVER (PARTITION BY po_number, po_line) AS total,
           max(qty_received) OVER (PARTITION BY po_number, po_line) AS largest
    FROM typed_receipts
    LEFT JOIN (
        SELECT po_number, po_line, min(leading_iso_date(raw.po_date)) AS ordered_on, max(qty_ordered) AS ordered
        FROM typed_purchases GROUP BY ALL
    ) USING (po_number, po_line)
)
SELECT rule_id, row_no, coalesce(line_key, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('E-GR-01', raw.gr_number, first_number || '-' || gr_line, is_doubled),
    ('E-GR-02', raw.receipt_date, NULL, raw.receipt_date IS NULL),
    ('E-GR-03', raw.receipt_date, NULL, receipt_date < ordered_on),
    ('E-GR-04', raw.po_number, NULL, has_order IS NOT TRUE),
    ('E-GR-05', raw.qty_received, NULL,
     NOT is_doubled AND ordered > 0 AND total > ordered AND (qty_received > ordered OR qty_received = largest)),
    ('E-GR-06', raw.part_number, NULL, is_part_number(raw.part_number) IS NOT TRUE)
) AS checks (rule_id, shown, related, fails)
WHERE fails
