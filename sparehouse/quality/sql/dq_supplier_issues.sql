SELECT * EXCLUDE (load_day, is_latest) FROM supplier_issues_by_load_day WHERE is_latest
