SELECT *, left(rule_id, 4) AS source
FROM (
    SELECT * FROM dq_branch_issues
    UNION ALL BY NAME SELECT * FROM dq_product_family_issues
    UNION ALL BY NAME SELECT * FROM dq_product_issues
    UNION ALL BY NAME SELECT * FROM dq_supplier_issues
    UNION ALL BY NAME SELECT * FROM dq_equipment_issues
    UNION ALL BY NAME SELECT * FROM dq_part_issues
    UNION ALL BY NAME SELECT * FROM dq_sales_order_issues
    UNION ALL BY NAME SELECT * FROM dq_demand_issues
    UNION ALL BY NAME SELECT * FROM dq_purchase_order_issues
    UNION ALL BY NAME SELECT * FROM dq_goods_receipt_issues
    UNION ALL BY NAME SELECT * FROM dq_inventory_issues
    UNION ALL BY NAME SELECT * FROM dq_safety_stock_issues
    UNION ALL BY NAME SELECT * FROM dq_policy_issues
    UNION ALL BY NAME SELECT * FROM dq_supplier_exception_issues
    UNION ALL BY NAME SELECT * FROM dq_critical_part_issues
    UNION ALL BY NAME SELECT * FROM dq_override_issues
    UNION ALL BY NAME SELECT * FROM dq_external_issues
)
