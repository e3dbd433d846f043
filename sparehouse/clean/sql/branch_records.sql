SELECT *, if(name_key IS NULL, branch_id, min(branch_id) OVER (PARTITION BY name_key)) AS survivor
FROM (SELECT DISTINCT ON (branch_id) * FROM typed_branches WHERE branch_id IS NOT NULL ORDER BY row_no)
