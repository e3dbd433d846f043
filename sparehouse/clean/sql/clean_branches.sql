SELECT branch_id,
       array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(lower(trimmed(place)), '[^ .-]+|[ .-]')], '')
           AS branch_name,
       coalesce(
           (SELECT arg_min(region, branch_id) FROM branch_records AS m WHERE m.survivor = own.branch_id),
           (SELECT if(count(DISTINCT region) = 1, min(region), NULL) FROM branch_records AS m
            WHERE m.survivor = m.branch_id AND m.state = own.state)) AS region,
       (SELECT arg_min(state, branch_id) FROM branch_records AS m WHERE m.survivor = own.branch_id) AS state_code,
       raw.branch_type, open_date, coalesce(is_active = 'Y', false) AS is_active,
       (SELECT string_agg(branch_id, ', ' ORDER BY branch_id) FROM branch_records AS m
        WHERE m.survivor = own.branch_id) AS source_branch_ids
FROM (SELECT *, regexp_replace(raw.branch_name, '\b(branch|store)\b', '', 'gi') AS place FROM branch_records) AS own
WHERE survivor = branch_id
