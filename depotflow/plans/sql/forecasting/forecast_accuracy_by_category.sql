SELECT model_name, category, horizon_days, count(*) AS points,
       sum(f.actual_units)::BIGINT AS actual_units,
       sum(forecast_units)::DECIMAL(28,3) AS forecast_units,
       avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse,
       100 * sum(absolute_error) / nullif(sum(f.actual_units), 0) AS wape_pct,
       100 - wape_pct AS accuracy_pct
FROM {baseline_forecast_fact} f JOIN product_master USING (sku_id)
GROUP BY model_name, category, horizon_days
