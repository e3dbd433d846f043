WITH counted AS (
    SELECT po_number, po_line, count(*) AS deliveries, sum(qty_accepted + qty_rejected) AS arrived,
           max(receipt_date) AS arrived_on
    FROM (SELECT DISTINCT ON (gr_number, gr_line) * FROM typed_receipts WHERE line_key IS NOT NULL ORDER BY row_no)
    WHERE NOT is_doubled GROUP BY ALL
)
SELECT po_number, po_line, qty_ordered, coalesce(deliveries, 0) AS receipts,
       coalesce(arrived, 0)::BIGINT AS qty_received,
       arrived_on AS last_receipt_date,
       CASE WHEN qty_ordered > 0 AND arrived >= qty_ordered THEN 'Closed' WHEN arrived > 0 THEN 'Partially Received'
            ELSE 'Open' END AS line_status
FROM (SELECT DISTINCT ON (po_number, po_line) * FROM typed_purchases WHERE line_key IS NOT NULL ORDER BY row_no)
LEFT JOIN counted USING (po_number, po_line)
