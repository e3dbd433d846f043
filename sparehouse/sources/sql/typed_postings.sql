SELECT row_no, raw, read_id(raw.txn_id) AS txn_id, read_timestamp(raw.txn_timestamp) AS txn_timestamp,
       read_id(raw.branch_id) AS branch_id, read_id(raw.part_id) AS part_id,
       canonical_part_number(raw.part_number) AS canonical_number,
       CASE WHEN upper(trimmed(raw.txn_type)) IN ('ISS', 'ISSUE', 'GI') THEN 'Goods Issue'
            WHEN upper(trimmed(raw.txn_type)) IN ('RCPT', 'GR', 'RECEIPT') THEN 'Goods Receipt'
            ELSE [kind FOR kind IN ['Opening Balance', 'Goods Issue', 'Goods Issue - Backorder', 'Goods Receipt',
                                    'Transfer In', 'Transfer Out', 'Cycle Count Adjustment', 'Customer Return']
                  IF upper(kind) = upper(trimmed(raw.txn_type))][1] END AS txn_type,
       read_int(raw.qty) AS qty,
       CASE WHEN upper(trimmed(raw.reference_type)) IN ('SO', 'GR', 'TRANSFER', 'COUNT', 'MIGRATION')
            THEN upper(trimmed(raw.reference_type)) END AS reference_type,
       read_id(raw.reference_id) AS reference_id, read_money(raw.unit_cost_usd) AS unit_cost_usd
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM inventory_transactions) AS raw
