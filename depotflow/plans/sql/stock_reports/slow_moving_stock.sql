SELECT sku_id, warehouse_id, sku_name, category, abc_class, xyz_class, on_hand_inventory, unit_cost,
       (on_hand_inventory * unit_cost)::DECIMAL(18,2) AS capital_locked,
       mean_daily_demand, on_hand_inventory / mean_daily_demand AS coverage_days,
       row_number() OVER (ORDER BY capital_locked DESC, sku_id, warehouse_id) AS capital_rank
FROM {described_nodes}
WHERE abc_class IN ('A', 'B') AND mean_daily_demand > 0
  AND on_hand_inventory > 45 * mean_daily_demand
