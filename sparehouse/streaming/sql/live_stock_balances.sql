SELECT branch_id, part_id, sum(qty)::BIGINT AS on_hand_qty, count(*) AS postings, max(txn_id) AS last_txn_id,
       max(txn_timestamp) AS last_posted_at, on_hand_qty <= 0 AS is_stockout
FROM (SELECT DISTINCT ON (txn_id) * FROM resolved_postings WHERE txn_id IS NOT NULL ORDER BY row_no)
WHERE branch_id IS NOT NULL AND part_id IS NOT NULL AND qty IS NOT NULL GROUP BY 1, 2
