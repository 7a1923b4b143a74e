SELECT sku_id, warehouse_id, abc_class, service_level::DOUBLE AS service_level,
       ceil(z * spread - 1e-9)::BIGINT AS safety_stock,
       ceil(d * l + safety_stock - 1e-9)::BIGINT AS reorder_point,
       safety_stock - ceil(1.645 * spread - 1e-9)::BIGINT AS safety_stock_change,
       (safety_stock_change * unit_cost)::DECIMAL(18,2) AS capital_change
FROM {node_terms}
JOIN {sku_profiling_job} USING (sku_id)
JOIN (VALUES ('A', 0.98, 2.054), ('B', 0.95, 1.645), ('C', 0.90, 1.282))
    targets(abc_class, service_level, z) USING (abc_class)
