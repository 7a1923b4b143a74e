WITH facts AS (
    SELECT * FROM {inventory_snapshot_job} UNION ALL BY NAME SELECT * FROM {policy_ledger}
)
SELECT ['cell', 'warehouse', 'category', 'total'][grouping(f.warehouse_id, p.category) + 1]
            AS grain,
       coalesce(f.warehouse_id, 'All') AS warehouse_id, coalesce(p.category, 'All') AS category,
       coalesce(sum(inventory_capital_tied), 0)::DECIMAL(28,2) AS inventory_value,
       coalesce(sum(on_hand_inventory), 0)::BIGINT AS on_hand_units,
       coalesce(sum(on_order_inventory), 0)::BIGINT AS on_order_units,
       coalesce(sum(is_stockout_risk), 0)::BIGINT AS at_risk_nodes,
       coalesce(sum(fulfilled_units) FILTER (policy_name = 'optimized')
            / nullif(sum(demand_units) FILTER (policy_name = 'optimized'), 0), 0)
            AS fill_rate_optimized,
       coalesce(sum(fulfilled_units) FILTER (policy_name = 'baseline')
            / nullif(sum(demand_units) FILTER (policy_name = 'baseline'), 0), 0)
            AS fill_rate_baseline,
       coalesce(avg(is_stockout) FILTER (policy_name = 'optimized'), 0) AS stockout_rate_optimized,
       coalesce(sum(total_cost) FILTER (policy_name = 'optimized'), 0)::DECIMAL(28,2)
            AS cost_optimized,
       coalesce(sum(total_cost) FILTER (policy_name = 'baseline'), 0)::DECIMAL(28,2)
            AS cost_baseline,
       (cost_baseline - cost_optimized)::DECIMAL(28,2) AS net_savings,
       coalesce(net_savings / nullif(cost_baseline, 0), 0) AS savings_share
FROM facts f JOIN product_master p USING (sku_id)
GROUP BY CUBE (f.warehouse_id, p.category)
HAVING count(*) > 0
