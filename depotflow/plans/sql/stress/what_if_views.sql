WITH views AS (
    SELECT * FROM dashboard_views JOIN {normal_quantiles} USING (service_pct)
    WHERE demand_pct BETWEEN -20 AND 50 AND lead_time_pct BETWEEN 0 AND 100
      AND holding_pct BETWEEN 15 AND 35
), usual AS (
    SELECT sku_id, warehouse_id, working_capital AS usual_capital
    FROM {scenario_node_impact}
    WHERE scenario = 'baseline'
), shocked AS (
    SELECT n.*, usual_capital, view_id, z, 1 + demand_pct / 100 AS m, 1 + lead_time_pct / 100 AS k,
           holding_pct / 100 AS r
    FROM {described_nodes} n
    JOIN usual USING (sku_id, warehouse_id)
    JOIN views v ON coalesce(v.warehouse_id = n.warehouse_id, true)
                AND coalesce(v.category = n.category, true)
)
SELECT view_id, count(sku_id) AS nodes,
       avg(new_safety_stock) AS avg_safety_stock, avg(new_reorder_point) AS avg_reorder_point,
       sum(capital) AS working_capital, sum(holding + ordering) AS annual_policy_cost,
       count(*) FILTER (is_at_risk = 1) AS at_risk_nodes,
       avg_safety_stock - avg(safety_stock_variable_lt) AS safety_stock_change,
       avg_reorder_point - avg(reorder_point) AS reorder_point_change,
       at_risk_nodes - count(*) FILTER (is_stockout_risk = 1) AS at_risk_change,
       100 * (working_capital / nullif(sum(usual_capital), 0) - 1) AS capital_change_pct
FROM views LEFT JOIN {replanned_nodes} USING (view_id)
GROUP BY view_id
