SELECT sku_id, warehouse_id, supplier_id,
       if(total_orders >= 2, 'observed', 'contracted') AS lead_source,
       if(total_orders >= 2, avg_actual_lt, l) AS lead_mean,
       if(total_orders >= 2, std_actual_lt, v) AS lead_std,
       ceil(1.645 * sqrt(lead_mean * s * s + d * d * lead_std * lead_std) - 1e-9)::BIGINT
            AS safety_stock,
       ceil(d * lead_mean + safety_stock - 1e-9)::BIGINT AS reorder_point,
       reorder_point - ceil(d * l + ceil(1.645 * spread - 1e-9) - 1e-9)::BIGINT
            AS reorder_point_change
FROM {node_terms} LEFT JOIN {supplier_lead_times} USING (supplier_id)
