WITH facts(fact_name, sku_id, warehouse_id, own_supplier, day, amount) AS (
    SELECT 'demand', sku_id, warehouse_id, NULL, demand_date, demand_units FROM {latest_demand}
    UNION ALL
    SELECT 'forecasts', sku_id, warehouse_id, NULL, forecast_date, actual_units
    FROM {baseline_forecast_fact}
    UNION ALL
    SELECT 'ledger', sku_id, warehouse_id, NULL, demand_date, fulfilled_units FROM {policy_ledger}
    UNION ALL
    SELECT 'snapshot', sku_id, warehouse_id, NULL, NULL, on_hand_inventory
    FROM {inventory_snapshot_job}
    UNION ALL
    SELECT 'orders', sku_id, warehouse_id, supplier_id, NULL, order_quantity
    FROM {purchase_order_fact_load}
), passing AS (
    SELECT view_id, fact_name, sku_id, amount
    FROM facts f
    JOIN product_master p USING (sku_id)
    JOIN dashboard_views v
        ON coalesce(v.warehouse_id = f.warehouse_id, true)
       AND coalesce(v.category = p.category, true)
       AND coalesce(v.supplier_id = coalesce(own_supplier, preferred_supplier_id), true)
       AND coalesce(day >= date_from, true) AND coalesce(day <= date_to, true)
)
SELECT view_id, fact_name, count(sku_id) AS row_count, count(DISTINCT sku_id) AS sku_count,
       coalesce(sum(amount), 0)::BIGINT AS units
FROM (
    SELECT view_id, unnest(['demand', 'forecasts', 'ledger', 'snapshot', 'orders']) AS fact_name
    FROM dashboard_views
)
LEFT JOIN passing USING (view_id, fact_name)
GROUP BY ALL
