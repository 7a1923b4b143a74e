WITH shocked AS (
    SELECT *, h * annual_holding_cost_rate AS r
    FROM (
        SELECT *, unnest((SELECT list(s) FROM {stress_scenarios} s), recursive := true)
        FROM {described_nodes}
    )
)
SELECT scenario, sku_id, warehouse_id, new_safety_stock AS safety_stock,
       new_reorder_point AS reorder_point, new_eoq AS eoq, capital AS working_capital,
       holding AS annual_holding_cost, ordering AS annual_ordering_cost, is_at_risk
FROM {replanned_nodes}
