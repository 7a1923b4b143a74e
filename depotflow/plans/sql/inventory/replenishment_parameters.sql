SELECT sku_id, warehouse_id, total_days, total_units,
       d AS mean_daily_demand, s AS std_daily_demand, s / greatest(d, 0.001) AS cv_demand,
       l AS lead_time_days, lead_time_std_days::DECIMAL(18,2) AS lead_time_std_days,
       ceil(1.645 * s * sqrt(l) - 1e-9)::BIGINT AS safety_stock_fixed_lt,
       ceil(1.645 * spread - 1e-9)::BIGINT AS safety_stock_variable_lt,
       ceil(d * l + safety_stock_variable_lt - 1e-9)::BIGINT AS reorder_point,
       greatest(moq, b * ceil(
           sqrt(2 * greatest(1, 365 * d) * fixed_ordering_cost / greatest(0.01, r * unit_cost)) / b
           - 1e-9))::BIGINT AS eoq,
       ceil(14 * d - 1e-9)::BIGINT AS baseline_rop,
       greatest(moq, b * ceil(21 * d / b - 1e-9))::BIGINT AS baseline_order_qty
FROM {node_terms}
