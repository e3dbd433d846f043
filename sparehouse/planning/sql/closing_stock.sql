SELECT s.*, unit_cost_usd, primary_supplier_id, coalesce(criticality, 'Unknown') AS criticality
FROM inventory_snapshot_daily AS s JOIN clean_parts USING (part_id) WHERE snapshot_date = '2026-09-30'
