-- Snapshot rows with the names and terms of their masters, and the quantity to order.
SELECT snapshot.*, sku_name, category, unit_cost::DECIMAL(18,2) AS unit_cost, moq,
       batch_order_multiple, fixed_ordering_cost, warehouse_name, annual_holding_cost_rate,
       supplier_id, supplier_name,
       (batch_order_multiple * ceil(
           greatest(reorder_point - inventory_position, eoq, moq) / batch_order_multiple
       ))::BIGINT AS recommended_qty
FROM {inventory_snapshot_job} snapshot
JOIN product_master USING (sku_id)
JOIN warehouse_master USING (warehouse_id)
JOIN supplier_master ON supplier_id = preferred_supplier_id
