SELECT sku_id, warehouse_id,
       unnest(['baseline', 'optimized']) AS policy_name,
       unnest([baseline_rop, reorder_point]) AS reorder_point,
       unnest([baseline_order_qty, eoq]) AS order_qty,
       unnest([greatest(5, round_even(thousandths / 1000, 0))::BIGINT
               FOR thousandths IN [10 * daily, 1000 * safety_stock_variable_lt + 7 * daily]])
            AS opening_stock,
       greatest(1, l) AS lead_days, unit_cost::DECIMAL(18,2) AS unit_cost,
       fixed_ordering_cost::DECIMAL(18,2) AS fixed_ordering_cost, r::DECIMAL(18,4) AS holding_rate,
       (base_sell_price - unit_cost + 2)::DECIMAL(18,2) AS stockout_penalty
FROM (SELECT *, round_even(1000 * total_units / total_days, 0) AS daily FROM {node_terms})
JOIN {replenishment_parameters} USING (sku_id, warehouse_id)
