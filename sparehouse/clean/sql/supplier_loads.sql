WITH firms AS (
    SELECT load_day, survivor,
           arg_min(tier, supplier_id) FILTER (rtrim(raw.supplier_tier, ' ') = tier) AS standard_tier,
           arg_min(read_state(raw.state), supplier_id) AS state_code,
           arg_min(lead_days, supplier_id) FILTER (lead_days > 0) AS stated_days,
           arg_min(on_time, supplier_id) FILTER (on_time BETWEEN 0 AND 100) AS claimed,
           string_agg(supplier_id, ', ' ORDER BY supplier_id) AS source_supplier_ids
    FROM suppliers_by_load_day GROUP BY ALL
), promises AS (
    SELECT load_day, survivor, promised_date - po_date AS promised_days
    FROM suppliers_by_load_day JOIN typed_purchases USING (supplier_id)
    WHERE order_type = 'Stock' AND promised_date >= po_date
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY load_day, survivor
        ORDER BY count(*) DESC, promised_days) = 1
)
SELECT load_day, is_latest, supplier_id, trimmed(raw.supplier_name) AS supplier_name,
       coalesce(standard_tier, tier) AS supplier_tier, raw.supplier_type, raw.city, state_code,
       coalesce(stated_days, promised_days)::INT AS lead_time_days,
       round(claimed, 1)::DECIMAL(5, 1) AS on_time_delivery_pct, raw.payment_terms,
       coalesce(read_flag(raw.is_active) = 'Y', false) AS is_active, source_supplier_ids
FROM suppliers_by_load_day JOIN firms USING (load_day, survivor) LEFT JOIN promises USING (load_day, survivor)
WHERE supplier_id = survivor
