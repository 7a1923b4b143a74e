SELECT sku_id, warehouse_id, sku_name, category, supplier_id, supplier_name,
       on_hand_inventory, on_order_inventory, inventory_position, reorder_point,
       reorder_point - inventory_position AS inventory_deficit, eoq, moq, recommended_qty,
       (recommended_qty * unit_cost)::DECIMAL(18,2) AS estimated_spend,
       row_number() OVER (ORDER BY inventory_deficit DESC, sku_id, warehouse_id) AS deficit_rank
FROM {described_nodes}
WHERE inventory_position <= reorder_point
