SELECT branch_id AS source_id, survivor FROM branch_records
UNION ALL
SELECT upper(branch_name), min(branch_id) FROM clean_branches
WHERE upper(branch_name) NOT IN (SELECT branch_id FROM branch_records) GROUP BY ALL
