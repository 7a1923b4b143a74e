SELECT sku_id, row_number() OVER (ORDER BY wape DESC, sku_id)::INT AS error_rank,
       sku_name, category, actual_units, mae, wape
FROM (
    SELECT sku_id, sum(f.actual_units)::BIGINT AS actual_units, avg(absolute_error) AS mae,
           coalesce(sum(absolute_error * 1000)::BIGINT / nullif(1000 * sum(f.actual_units), 0), 0)
                AS wape
    FROM {baseline_forecast_fact} f
    WHERE model_name = 'seasonal_naive'
    GROUP BY ALL
)
JOIN product_master USING (sku_id)
QUALIFY error_rank <= 10
