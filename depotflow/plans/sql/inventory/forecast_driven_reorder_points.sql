WITH best AS (
    SELECT sku_id, warehouse_id, model_name,
           avg(forecast_units) AS forecast_daily_demand, sqrt(avg(squared_error)) AS forecast_rmse
    FROM {baseline_forecast_fact}
    GROUP BY sku_id, warehouse_id, model_name
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, warehouse_id ORDER BY sum(absolute_error), model_name) = 1
)
SELECT best.*,
       ceil(1.645 * sqrt(l * pow(forecast_rmse, 2) + pow(forecast_daily_demand * v, 2)) - 1e-9)
            ::BIGINT AS safety_stock,
       ceil(forecast_daily_demand * l + safety_stock - 1e-9)::BIGINT AS reorder_point,
       reorder_point - ceil(d * l + ceil(1.645 * spread - 1e-9) - 1e-9)::BIGINT
            AS reorder_point_change
FROM best JOIN {node_terms} USING (sku_id, warehouse_id)
