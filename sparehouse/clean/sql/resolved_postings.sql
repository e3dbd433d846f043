SELECT t.* REPLACE (b.survivor AS branch_id, coalesce(p.part_id, numbered_part) AS part_id)
FROM typed_postings AS t
LEFT JOIN branch_survivors AS b ON b.source_id = t.branch_id
LEFT JOIN part_crosswalk AS p ON p.source_part_id = t.part_id
LEFT JOIN surviving_numbers AS n ON n.canonical_number = t.canonical_number
