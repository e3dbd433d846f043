SELECT equipment_id, serial_number, p.product_id, p.product_name AS equipment_model, p.product_category_id,
       CASE WHEN model_year BETWEEN 1990 AND 2027 THEN model_year::INT END AS model_year,
       CASE WHEN meter_hours >= 0 THEN meter_hours END AS service_meter_hours, b.survivor AS home_branch_id,
       e.raw.ownership
FROM (SELECT DISTINCT ON (equipment_id) * FROM typed_equipment WHERE equipment_id IS NOT NULL ORDER BY row_no) AS e
JOIN product_records AS x ON x.product_id = e.product_id
JOIN clean_products AS p ON p.product_id = x.survivor
LEFT JOIN branch_survivors AS b ON b.source_id = read_id(e.raw.home_branch_id)
WHERE coalesce(first_holder = equipment_id, true)
