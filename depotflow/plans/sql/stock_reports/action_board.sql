SELECT sku_id, warehouse_id,
       row_number() OVER (ORDER BY days_of_coverage, sku_id, warehouse_id) AS board_rank,
       warehouse_name, sku_name, category, supplier_name, on_hand_inventory, inventory_position,
       reorder_point, days_of_coverage, eoq, (eoq * unit_cost)::DECIMAL(18,2) AS order_spend
FROM {described_nodes}
WHERE is_below_rop = 1
