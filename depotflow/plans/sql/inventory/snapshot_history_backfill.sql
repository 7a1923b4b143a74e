WITH known AS (
    SELECT count_date, sku_id, warehouse_id, on_hand_inventory, on_order_inventory, backorders,
           count(*) AS n, sum(demand_units) AS units,
           avg(demand_units) AS mean, coalesce(var_samp(demand_units), 0.25) AS variance
    FROM (SELECT DISTINCT * FROM stock_counts)
    JOIN {latest_demand} USING (sku_id, warehouse_id)
    WHERE demand_date <= count_date
    GROUP BY ALL
)
SELECT count_date AS snapshot_date, sku_id, warehouse_id, n AS history_days,
       mean AS mean_daily_demand,
       ceil(1.645 * sqrt(l * variance + pow(mean * v, 2)) - 1e-9)::BIGINT AS safety_stock,
       ceil(mean * l + safety_stock - 1e-9)::BIGINT AS reorder_point,
       on_hand_inventory,
       on_hand_inventory + on_order_inventory - backorders AS inventory_position,
       (inventory_position <= reorder_point)::INT AS is_below_rop,
       (is_below_rop = 1 OR on_hand_inventory * n < units * l)::INT AS is_stockout_risk
FROM known JOIN {node_terms} USING (sku_id, warehouse_id)
