WITH policies AS (
    SELECT sku_id, warehouse_id, pct AS policy_name,
           ceil(z * spread - 1e-9)::BIGINT AS safety_stock,
           ceil(d * l + safety_stock - 1e-9)::BIGINT AS reorder_point,
           greatest(5, round_even(
               (1000 * safety_stock + 7 * round_even(1000 * total_units / total_days, 0)) / 1000, 0
           ))::BIGINT AS opening_stock,
           order_qty, lead_days, p.unit_cost, p.fixed_ordering_cost, holding_rate, stockout_penalty
    FROM (
        SELECT *, unnest([90, 95, 98, 99]) AS pct, unnest([1.282, 1.645, 2.054, 2.326]) AS z
        FROM {node_terms}
    )
    JOIN {policy_table} p USING (sku_id, warehouse_id)
    WHERE p.policy_name = 'optimized'
), replayed AS {latest_demand}, trials AS (
    SELECT sku_id, warehouse_id, policy_name, sum(lost_sales_units)::BIGINT AS total_lost_sales,
           sum(total_cost)::DECIMAL(28,2) AS total_cost
    FROM {replayed_days}
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, policy_name AS service_level_pct, safety_stock, reorder_point,
       total_lost_sales, total_cost,
       (max(total_cost) FILTER (policy_name = 95) OVER (PARTITION BY sku_id, warehouse_id)
            - total_cost)::DECIMAL(28,2) AS savings_vs_95
FROM trials JOIN policies USING (sku_id, warehouse_id, policy_name)
QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY total_cost, policy_name) = 1
