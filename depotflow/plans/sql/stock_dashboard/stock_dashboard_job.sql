WITH settings AS (
    SELECT view_id::VARCHAR AS setting, warehouse_id, category,
           demand_pct, lead_time_pct, service_pct, holding_pct
    FROM dashboard_views
    UNION ALL SELECT 'one_off', NULL, 'FOODS', 20, 50, 95, 22
), selected AS (
    SELECT n.*, s.* EXCLUDE (warehouse_id, category)
    FROM {described_nodes} n
    JOIN settings s ON coalesce(s.warehouse_id = n.warehouse_id, true)
                   AND coalesce(s.category = n.category, true)
), shocked AS (
    SELECT *, 1 + demand_pct / 100 AS m, 1 + lead_time_pct / 100 AS k, holding_pct / 100 AS r
    FROM selected JOIN {normal_quantiles} USING (service_pct)
    WHERE demand_pct BETWEEN -20 AND 50 AND lead_time_pct BETWEEN 0 AND 100
      AND holding_pct BETWEEN 15 AND 35
), board AS (
    SELECT setting, sku_id, warehouse_id, (eoq * unit_cost)::DECIMAL(18,2) AS order_spend,
           row_number() OVER (
               PARTITION BY setting ORDER BY days_of_coverage, sku_id, warehouse_id
           ) AS board_rank
    FROM selected
    WHERE is_below_rop = 1
)
SELECT setting, sku_id, warehouse_id, s.abc_class, s.days_of_coverage, s.inventory_capital_tied,
       board_rank, order_spend, new_safety_stock AS what_if_safety_stock,
       new_reorder_point AS what_if_reorder_point, capital AS what_if_working_capital,
       is_at_risk AS what_if_at_risk
FROM selected s
LEFT JOIN board USING (setting, sku_id, warehouse_id)
LEFT JOIN {replanned_nodes} USING (setting, sku_id, warehouse_id)
