SELECT supplier_id, supplier_name, on_time_orders / total_orders AS otd_rate,
       count(DISTINCT sku_id) AS sku_count, count(sku_id) AS nodes,
       coalesce(sum(inventory_capital_tied), 0)::DECIMAL(28,2) AS inventory_value
FROM {supplier_lead_times}
LEFT JOIN {described_nodes} USING (supplier_id, supplier_name)
WHERE 10 * on_time_orders < 9 * total_orders
GROUP BY ALL
