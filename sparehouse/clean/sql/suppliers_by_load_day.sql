SELECT *, if(name_key IS NULL, supplier_id, min(supplier_id) OVER (PARTITION BY load_day, name_key, city_key))
    AS survivor,
       load_day = max(load_day) OVER () AS is_latest
FROM (
    SELECT DISTINCT ON (load_day, supplier_id) *
    FROM (SELECT DISTINCT loaded_at::DATE AS load_day FROM supplier_master)
    JOIN typed_suppliers ON loaded_at::DATE <= load_day AND supplier_id IS NOT NULL
    ORDER BY loaded_at DESC, row_no
)
