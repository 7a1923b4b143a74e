SELECT count(*) AS nodes,
       coalesce(sum(on_hand_inventory), 0)::BIGINT AS on_hand_units,
       coalesce(sum(inventory_capital_tied), 0)::DECIMAL(28,2) AS capital_tied,
       count(*) FILTER (is_below_rop = 1) AS below_rop_nodes,
       count(*) FILTER (is_stockout_risk = 1) AS at_risk_nodes,
       avg(is_below_rop) AS below_rop_share, avg(is_stockout_risk) AS at_risk_share,
       avg(days_of_coverage) AS avg_days_of_coverage,
       avg(safety_stock_fixed_lt) AS avg_safety_stock_fixed_lt,
       avg(safety_stock_variable_lt) AS avg_safety_stock_variable_lt
FROM {inventory_snapshot_job}
