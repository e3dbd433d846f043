SELECT DISTINCT ON (part_id) *,
       coalesce(canonical_part_number(raw.part_number), upper(trimmed(raw.part_number))) AS part_number,
       nullif(trim(replace(replace(replace(regexp_replace(upper(raw.part_description), ' +', ' ', 'g'),
           'FLTR', 'FILTER'), 'ASSY', 'ASSEMBLY'), ' (SUPERSEDED)', ''), ' '), '') AS part_description,
       coalesce(upper(raw.part_description) LIKE '%SUPERSEDED%', false) AS is_superseded
FROM typed_parts WHERE part_id IS NOT NULL ORDER BY row_no
