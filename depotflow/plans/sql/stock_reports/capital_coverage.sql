SELECT sku_id, warehouse_id, warehouse_name, sku_name, category,
       on_hand_inventory, inventory_position, unit_cost,
       (on_hand_inventory * unit_cost)::DECIMAL(18,2) AS capital_on_hand,
       (inventory_position * unit_cost)::DECIMAL(18,2) AS capital_position,
       mean_daily_demand, on_hand_inventory / nullif(mean_daily_demand, 0) AS coverage_days,
       CASE WHEN mean_daily_demand = 0 THEN 'dead'
            WHEN on_hand_inventory < 7 * mean_daily_demand THEN 'critical'
            WHEN on_hand_inventory <= 30 * mean_daily_demand THEN 'healthy'
            ELSE 'overstocked' END AS coverage_status,
       row_number() OVER (ORDER BY capital_on_hand DESC, sku_id, warehouse_id) AS capital_rank
FROM {described_nodes}
