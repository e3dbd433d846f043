SELECT *, if(model_key IS NULL, product_id, min(product_id) OVER (PARTITION BY model_key)) AS survivor
FROM (
    SELECT DISTINCT ON (product_id) * FROM typed_hierarchy
    WHERE record_type = 'product' AND product_id IS NOT NULL ORDER BY row_no
)
