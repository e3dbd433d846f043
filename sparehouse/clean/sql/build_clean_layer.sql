WITH sizes (clean_table, clean_rows) AS (
    SELECT 'clean_branches', count(*) FROM clean_branches
    UNION ALL SELECT 'clean_product_families', count(*) FROM clean_product_families
    UNION ALL SELECT 'clean_product_categories', count(*) FROM clean_product_categories
    UNION ALL SELECT 'clean_products', count(*) FROM clean_products
    UNION ALL SELECT 'clean_suppliers', count(*) FROM clean_suppliers
    UNION ALL SELECT 'clean_parts', count(*) FROM clean_parts
    UNION ALL SELECT 'clean_equipment', count(*) FROM clean_equipment
    UNION ALL SELECT 'clean_sales_lines', count(*) FROM clean_sales_lines
    UNION ALL SELECT 'clean_demand_lines', count(*) FROM clean_demand_lines
    UNION ALL SELECT 'clean_receipt_lines', count(*) FROM clean_receipt_lines
    UNION ALL SELECT 'clean_purchase_lines', count(*) FROM clean_purchase_lines
    UNION ALL SELECT 'clean_inventory_transactions', count(*) FROM clean_inventory_transactions
    UNION ALL SELECT 'clean_inventory_policy', count(*) FROM clean_inventory_policy
    UNION ALL SELECT 'clean_safety_stock_targets', count(*) FROM clean_safety_stock_targets
    UNION ALL SELECT 'clean_supplier_exceptions', count(*) FROM clean_supplier_exceptions
    UNION ALL SELECT 'clean_critical_parts', count(*) FROM clean_critical_parts
    UNION ALL SELECT 'clean_forecast_overrides', count(*) FROM clean_forecast_overrides
    UNION ALL SELECT 'clean_economic_indicators', count(*) FROM clean_economic_indicators
    UNION ALL SELECT 'clean_fuel_prices', count(*) FROM clean_fuel_prices
    UNION ALL SELECT 'clean_storm_events', count(*) FROM clean_storm_events
    UNION ALL SELECT 'clean_weather_alerts', count(*) FROM clean_weather_alerts
)
SELECT *, (SELECT count(*) FROM quarantine_register AS q WHERE q.clean_table = sizes.clean_table) AS quarantined_rows,
       0::BIGINT AS repeated_keys
FROM sizes
