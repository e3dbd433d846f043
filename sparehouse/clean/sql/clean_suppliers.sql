SELECT * EXCLUDE (load_day, is_latest) FROM supplier_loads WHERE is_latest
