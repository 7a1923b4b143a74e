SELECT sku_id, warehouse_id,
       dense_rank() OVER (ORDER BY priority_code, order_value DESC) AS action_rank,
       priority_code, ['critical', 'high', 'medium'][priority_code] AS urgency_level,
       warehouse_name, sku_name, category, supplier_id, supplier_name, on_hand_inventory,
       inventory_position, reorder_point, days_of_coverage, recommended_qty, order_value
FROM (
    SELECT *, (recommended_qty * unit_cost)::DECIMAL(18,2) AS order_value,
           CASE WHEN on_hand_inventory <= 0 THEN 1
                WHEN days_of_coverage < lead_time_days THEN 2 ELSE 3 END AS priority_code
    FROM {described_nodes}
    WHERE inventory_position <= reorder_point
)
