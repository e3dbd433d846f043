WITH placed AS (
    SELECT *, CASE WHEN rtrim(raw.criticality, ' ') IN ('High', 'Medium', 'Low') THEN criticality END AS standard,
           regexp_replace(trimmed(raw.product_name), '^(torvanic |tor)', '', 'i') AS model,
           coalesce(
               (SELECT c.survivor FROM category_records AS c WHERE c.category_id = p.category_id),
               (SELECT c.survivor FROM typed_equipment AS e JOIN category_records AS c ON c.category_id = e.category_id
                WHERE e.product_id = p.product_id GROUP BY c.survivor ORDER BY count(*) DESC, c.survivor LIMIT 1)
           ) AS category
    FROM product_records AS p
)
SELECT product_id, 'TOR ' || trimmed(model) AS product_name, category AS product_category_id, c.product_family_id,
       coalesce(standard,
                (SELECT standard FROM placed AS p WHERE p.category = own.category AND p.standard IS NOT NULL
                 GROUP BY standard ORDER BY count(*) DESC, standard LIMIT 1),
                own.criticality) AS criticality,
       raw.lifecycle_status,
       (SELECT string_agg(product_id, ', ' ORDER BY product_id) FROM placed AS p
        WHERE p.survivor = own.product_id) AS source_product_ids
FROM placed AS own LEFT JOIN clean_product_categories AS c ON c.product_category_id = own.category
WHERE survivor = product_id
