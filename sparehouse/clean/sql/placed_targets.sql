SELECT e.*, b.survivor AS branch_id, numbered_part AS part_id
FROM safety_stock_entries AS e
LEFT JOIN branch_survivors AS b ON b.source_id = e.branch
LEFT JOIN surviving_numbers ON canonical_number = canonical_part_number(c02)
