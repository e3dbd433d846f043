SELECT *, if(category_name IS NULL, category_id, min(category_id) OVER (PARTITION BY upper(category_name))) AS survivor
FROM (
    SELECT DISTINCT ON (category_id) * FROM typed_hierarchy
    WHERE record_type = 'category' AND category_id IS NOT NULL ORDER BY row_no
)
