SELECT *, EXISTS (SELECT 1 FROM typed_purchases AS o WHERE o.po_number = r.po_number AND o.po_line = r.po_line)
    AS has_order,
       (SELECT min(txn_timestamp)::DATE FROM typed_postings
        WHERE reference_type = 'GR' AND reference_id = r.gr_number) AS posting_date
FROM (SELECT DISTINCT ON (gr_number, gr_line) * FROM typed_receipts WHERE line_key IS NOT NULL ORDER BY row_no) AS r
