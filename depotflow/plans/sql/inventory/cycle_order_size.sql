SELECT sku_id, warehouse_id, d IS NOT NULL AS has_history, coalesce(d, 2) AS mean_daily_demand,
       greatest(moq, b * ceil(mean_daily_demand * 18 / b - 1e-9))::BIGINT AS order_size
FROM (
    SELECT sku_id, moq, batch_order_multiple AS b,
           unnest((SELECT list(warehouse_id) FROM warehouse_master)) AS warehouse_id
    FROM product_master
    WHERE b >= 1
)
LEFT JOIN (SELECT sku_id, warehouse_id, avg(demand_units) AS d FROM {latest_demand} GROUP BY ALL)
    USING (sku_id, warehouse_id)
