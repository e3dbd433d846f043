WITH series AS (
    SELECT series_id, observation_date FROM clean_economic_indicators
    UNION ALL SELECT series_id, week_of FROM clean_fuel_prices
)
SELECT 'dim_date' AS mart_table, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_part', count(*) FROM dim_part
UNION ALL SELECT 'dim_supplier', count(*) + 1 FROM dim_supplier_history
UNION ALL SELECT 'dim_branch', count(*) + 1 FROM clean_branches
UNION ALL SELECT 'dim_product', count(product_category_id || product_family_id) + 1 FROM clean_products
UNION ALL SELECT 'dim_inventory_policy', count(*) + 1 FROM clean_inventory_policy
UNION ALL SELECT 'dim_equipment', count(*) + 1 FROM clean_equipment
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) + 1 FROM clean_sales_lines
UNION ALL SELECT 'dim_transaction_type', 9
UNION ALL SELECT 'dim_indicator', count(DISTINCT series_id) + 1 FROM series
UNION ALL SELECT 'fact_sales_lines', count(*) FROM fact_sales_lines
UNION ALL SELECT 'fact_purchase_lines', count(*) FROM fact_purchase_lines
UNION ALL SELECT 'fact_receipt_lines', count(*) FROM fact_receipt_lines
UNION ALL SELECT 'fact_inventory_transactions', count(*) FROM fact_inventory_transactions
UNION ALL SELECT 'inventory_snapshot_daily', count(*) FROM inventory_snapshot_daily
UNION ALL SELECT 'fact_economic_indicators', count(*) FROM series WHERE year(observation_date) BETWEEN 2018 AND 2027
UNION ALL SELECT 'fact_weather_events', count(*) FROM clean_storm_events
    WHERE year(begin_datetime) BETWEEN 2018 AND 2027
UNION ALL SELECT 'fact_supplier_exceptions', count(*) FROM clean_supplier_exceptions
UNION ALL SELECT 'fact_forecast_overrides', count(*) FROM clean_forecast_overrides
