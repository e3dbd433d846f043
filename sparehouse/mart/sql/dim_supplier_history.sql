WITH loads AS (
    SELECT * EXCLUDE (is_latest, source_supplier_ids) REPLACE (coalesce(supplier_tier, 'Unknown') AS supplier_tier)
    FROM supplier_loads
), changes AS (
    SELECT *, to_json((supplier_name, supplier_tier, supplier_type, lead_time_days, on_time_delivery_pct,
                       payment_terms, is_active))::VARCHAR AS terms
    FROM loads QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY supplier_id ORDER BY load_day)
)
SELECT supplier_id, if(lag(load_day) OVER versions IS NULL, DATE '1900-01-01', load_day) AS valid_from,
       coalesce(lead(load_day) OVER versions - 1, DATE '9999-12-31') AS valid_to,
       lead(load_day) OVER versions IS NULL AS is_current,
       row_number() OVER (ORDER BY load_day, supplier_id) AS supplier_key, * EXCLUDE (supplier_id, load_day, terms)
FROM changes WINDOW versions AS (PARTITION BY supplier_id ORDER BY load_day)
