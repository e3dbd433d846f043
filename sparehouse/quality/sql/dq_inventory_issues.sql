WITH compared AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY txn_id)
               AND count(*) OVER (PARTITION BY txn_id) > 1 AS is_resent
    FROM typed_postings
)
SELECT rule_id, row_no, coalesce(txn_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('E-IT-01', txn_id, txn_id, txn_id IS NOT NULL AND is_resent),
    ('E-IT-02', raw.balance_after, NULL, read_int(raw.balance_after) < 0),
    ('E-IT-03', raw.branch_id, NULL, raw.branch_id IS NULL),
    ('E-IT-04', raw.txn_type, NULL, (rtrim(raw.txn_type, ' ') = txn_type) IS NOT TRUE),
    ('E-IT-05', raw.txn_timestamp, NULL, leading_iso_date(raw.txn_timestamp) IS NULL),
    ('E-IT-06', raw.part_id, NULL, raw.part_id IS NULL)
) AS checks (rule_id, shown, related, fails)
WHERE fails
