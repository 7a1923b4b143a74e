WITH facts AS (
    SELECT *, unnest(['naive', 'seasonal_naive', 'trailing_mean']) AS model_name
    FROM {demand_fact_load}
    UNION ALL BY NAME
    SELECT * FROM {baseline_forecast_fact}
)
SELECT ['cell', 'warehouse', 'category', 'total'][grouping(f.warehouse_id, p.category) + 1]
            AS grain,
       coalesce(f.warehouse_id, 'All') AS warehouse_id, coalesce(p.category, 'All') AS category,
       model_name,
       sum(demand_units)::BIGINT AS demand_units,
       sum(f.revenue)::DECIMAL(28,2) AS revenue,
       sum(f.gross_profit)::DECIMAL(28,2) AS gross_profit,
       coalesce(sum(f.gross_profit) / nullif(sum(f.revenue), 0), 0) AS gross_margin,
       coalesce(sum(f.actual_units), 0)::BIGINT AS actual_units,
       coalesce(sum(forecast_units), 0)::DECIMAL(28,3) AS forecast_units,
       coalesce(sum(absolute_error) / nullif(sum(f.actual_units), 0), 0) AS wape,
       1 - wape AS accuracy,
       avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse, avg(error) AS mean_error
FROM facts f JOIN product_master p USING (sku_id)
GROUP BY model_name, CUBE (f.warehouse_id, p.category)
