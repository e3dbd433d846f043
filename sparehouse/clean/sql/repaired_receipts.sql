WITH attached AS (
    SELECT r.* REPLACE (if(has_order, po_number, matched_po_number) AS po_number,
                        if(has_order, po_line, matched_po_line) AS po_line)
    FROM receipt_records AS r LEFT JOIN match_orphan_receipts AS m ON m.gr_number = r.gr_number
        AND m.gr_line = r.gr_line
), dated AS (
    SELECT * REPLACE (if(
        receipt_date >= (SELECT min(po_date) FROM typed_purchases AS o
            WHERE o.po_number = r.po_number AND o.po_line = r.po_line),
        receipt_date, posting_date) AS receipt_date)
    FROM attached AS r
)
SELECT *, CASE WHEN is_doubled THEN 'E-GR-01' WHEN po_number IS NULL THEN 'E-GR-04'
               WHEN receipt_date IS NULL THEN 'CLEAN-04' END AS held_for
FROM dated
