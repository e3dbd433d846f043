SELECT s.supplier_id AS source_supplier_id, survivor AS supplier_id, trimmed(raw.supplier_name) AS source_supplier_name,
       name_key
FROM suppliers_by_load_day AS s WHERE is_latest
