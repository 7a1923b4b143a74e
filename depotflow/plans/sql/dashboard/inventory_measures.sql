SELECT ['cell', 'warehouse', 'category', 'total'][grouping(n.warehouse_id, n.category) + 1]
            AS grain,
       coalesce(n.warehouse_id, 'All') AS warehouse_id, coalesce(n.category, 'All') AS category,
       sum(safety_stock_variable_lt)::BIGINT AS safety_stock_units,
       sum(reorder_point)::BIGINT AS reorder_point_units,
       avg(days_of_coverage) AS avg_days_of_coverage,
       count(*) FILTER (is_below_rop = 1) AS below_rop_nodes,
       coalesce(sum(reorder_point - inventory_position) FILTER (is_below_rop = 1), 0)::BIGINT
            AS deficit_units,
       coalesce(sum(greatest(eoq, moq) * unit_cost) FILTER (is_below_rop = 1), 0)::DECIMAL(28,2)
            AS recommended_spend,
       coalesce(sum(inventory_capital_tied) FILTER (days_of_coverage > 45), 0)::DECIMAL(28,2)
            AS slow_moving_capital
FROM {described_nodes} n
GROUP BY CUBE (n.warehouse_id, n.category)
HAVING count(*) > 0
