SELECT e.*, survivor AS branch_id,
       CASE WHEN first_submission IS NOT NULL THEN 'S-FO-03' WHEN survivor IS NULL THEN 'S-FO-01'
            WHEN percentage IS NULL OR percentage NOT BETWEEN -100 AND 100 THEN 'S-FO-02' END AS held_for
FROM override_entries AS e LEFT JOIN branch_survivors ON source_id = upper(rtrim(split_part(c03, ';#', 1), ' '))
