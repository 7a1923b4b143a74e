SELECT model_name, category, sum(f.actual_units)::BIGINT AS actual_units,
       sum(f.absolute_error)::DECIMAL(28,3) AS absolute_error,
       coalesce(sum(f.absolute_error) / nullif(sum(f.actual_units), 0), 0) AS wape
FROM {baseline_forecast_fact} f JOIN product_master USING (sku_id)
GROUP BY ALL
