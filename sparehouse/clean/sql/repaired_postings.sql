SELECT * REPLACE (coalesce(
    t.branch_id,
    (SELECT min(branch_id) FROM clean_sales_lines
     WHERE t.reference_type = 'SO' AND sales_order_id || '-' || so_line = t.reference_id),
    (SELECT min(branch_id) FROM clean_receipt_lines WHERE t.reference_type = 'GR' AND gr_number = t.reference_id),
    (SELECT min(branch_id) FROM resolved_postings AS o
     WHERE o.part_id = t.part_id AND o.reference_id = t.reference_id AND o.txn_id != t.txn_id)) AS branch_id)
FROM (SELECT DISTINCT ON (txn_id) * FROM resolved_postings WHERE txn_id IS NOT NULL ORDER BY row_no) AS t
