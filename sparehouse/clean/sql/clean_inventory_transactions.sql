SELECT txn_id, txn_timestamp, branch_id, part_id, txn_type, qty, raw.unit_of_measure, reference_type, reference_id,
       sum(qty) OVER (PARTITION BY branch_id, part_id ORDER BY txn_id)::BIGINT AS balance_after, unit_cost_usd
FROM repaired_postings WHERE branch_id IS NOT NULL AND part_id IS NOT NULL AND qty IS NOT NULL
