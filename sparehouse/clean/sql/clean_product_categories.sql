SELECT category_id AS product_category_id, category_name AS product_category_name,
       coalesce(
           (SELECT f.survivor FROM product_records AS p
            JOIN category_records AS c ON c.category_id = p.category_id
            JOIN family_records AS f ON f.family_id = p.family_id
            WHERE c.survivor = own.category_id AND f.survivor IS NOT NULL
            GROUP BY f.survivor ORDER BY count(*) DESC, f.survivor LIMIT 1),
           (SELECT f.survivor FROM family_records AS f WHERE f.family_id = own.family_id)) AS product_family_id,
       (SELECT string_agg(category_id, ', ' ORDER BY category_id) FROM category_records AS c
        WHERE c.survivor = own.category_id) AS source_category_ids
FROM category_records AS own WHERE survivor = category_id
