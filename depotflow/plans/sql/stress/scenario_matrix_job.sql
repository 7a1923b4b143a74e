WITH totals AS (
    SELECT scenario, m AS demand_multiplier, k AS lead_time_multiplier, h AS holding_multiplier,
           service_pct::DOUBLE AS service_level_pct, z AS z_score,
           avg(safety_stock) AS avg_safety_stock, avg(reorder_point) AS avg_reorder_point,
           sum(working_capital ORDER BY sku_id, warehouse_id) AS working_capital,
           sum(n.annual_holding_cost) AS annual_holding_cost,
           sum(n.annual_ordering_cost) AS annual_ordering_cost,
           sum(n.annual_holding_cost + n.annual_ordering_cost ORDER BY sku_id, warehouse_id)
                AS annual_policy_cost,
           sum(is_at_risk)::BIGINT AS at_risk_nodes, 100 * avg(is_at_risk) AS at_risk_pct
    FROM {scenario_node_impact} n JOIN {stress_scenarios} USING (scenario)
    GROUP BY ALL
), baseline AS (
    SELECT annual_policy_cost AS cost, working_capital AS capital
    FROM totals WHERE scenario = 'baseline'
)
SELECT *, annual_policy_cost - (SELECT cost FROM baseline) AS cost_gap,
       100 * (annual_policy_cost / (SELECT nullif(cost, 0) FROM baseline) - 1) AS cost_gap_pct,
       working_capital - (SELECT capital FROM baseline) AS capital_gap,
       row_number() OVER (ORDER BY annual_policy_cost, scenario)::INT AS cost_rank
FROM totals
