SELECT txn_id, date_key(txn_timestamp) AS txn_date_key, branch_id, part_id, coalesce(t.txn_type, 'Unknown') AS txn_type,
       coalesce(regexp_extract(t.txn_type, 'Opening|Issue|Receipt|Transfer|Adjustment|Return'), 'Unknown')
           AS txn_category,
       qty, coalesce(t.unit_cost_usd, 0) AS unit_cost_usd,
       coalesce(qty * t.unit_cost_usd, 0)::DECIMAL(28, 2) AS value_usd,
       if(txn_category IN ('Issue', 'Return'), -value_usd, 0) AS cogs_value_usd, reference_id
FROM clean_inventory_transactions AS t
