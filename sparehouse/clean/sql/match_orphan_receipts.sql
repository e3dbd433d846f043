SELECT gr_number, gr_line, coalesce(receipt_date, posting_date) AS match_date, count(DISTINCT o.line_key) AS candidates,
       if(candidates = 1, min(o.po_number), NULL) AS matched_po_number,
       if(candidates = 1, min(o.po_line), NULL) AS matched_po_line
FROM receipt_records AS r
LEFT JOIN typed_purchases AS o
       ON o.line_key IS NOT NULL AND o.branch_id = r.branch_id AND o.part_id = r.part_id
      AND o.last_receipt_date = coalesce(receipt_date, posting_date) AND o.qty_received >= qty_accepted + qty_rejected
WHERE NOT has_order GROUP BY 1, 2, 3
