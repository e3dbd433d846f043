SELECT * EXCLUDE (is_held) FROM repaired_sales WHERE NOT is_held
