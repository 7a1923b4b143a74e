WITH counted AS (
    SELECT * FROM stock_counts
    WHERE count_date <= DATE '2025-09-28'
    QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY count_date DESC) = 1
)
SELECT DATE '2025-09-28' AS snapshot_date, sku_id, warehouse_id,
       on_hand_inventory, on_order_inventory, backorders,
       on_hand_inventory + on_order_inventory - backorders AS inventory_position,
       (round_even(1000 * n.total_units / n.total_days, 0)::BIGINT * 0.001)::DECIMAL(18,3)
            AS mean_daily_demand,
       (round_even(round(1000 * n.std_daily_demand, 8), 0)::BIGINT * 0.001)::DECIMAL(18,3)
            AS std_daily_demand,
       (round_even(round(10000 * n.cv_demand, 8), 0)::BIGINT * 0.0001)::DECIMAL(18,4) AS cv_demand,
       lead_time_days, lead_time_std_days,
       0.95::DOUBLE AS service_level_target, 1.645::DOUBLE AS z_score,
       safety_stock_fixed_lt, safety_stock_variable_lt, reorder_point, eoq,
       baseline_rop, baseline_order_qty,
       (round_even(200 * on_hand_inventory * n.total_days
            / greatest(20 * n.total_units, n.total_days), 0)
            ::BIGINT * 0.1)::DECIMAL(18,1) AS days_of_coverage,
       (on_hand_inventory * unit_cost)::DECIMAL(18,2) AS inventory_capital_tied,
       (inventory_position <= reorder_point)::INT AS is_below_rop,
       (is_below_rop = 1 OR on_hand_inventory * n.total_days < n.total_units * lead_time_days)::INT
            AS is_stockout_risk,
       abc_class, xyz_class, abc_xyz_segment
FROM {replenishment_parameters} n
JOIN counted USING (sku_id, warehouse_id)
JOIN product_master USING (sku_id)
JOIN {sku_profiling_job} USING (sku_id)
