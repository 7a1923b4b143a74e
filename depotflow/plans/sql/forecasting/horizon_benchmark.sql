SELECT model_name, horizon AS horizon_days, count(*) AS points,
       sum(f.actual_units)::BIGINT AS actual_units,
       avg(absolute_error) AS mae, sqrt(avg(pow(error, 2))) AS rmse, avg(-error) AS bias,
       100 * sum(absolute_error) / greatest(sum(f.actual_units), 1e-5) AS wape_pct,
       100 - wape_pct AS accuracy_pct
FROM (SELECT *, unnest([7, 14, 28]) AS horizon FROM {baseline_forecast_fact}) f
WHERE forecast_date - {holdout_cutoff} < horizon
GROUP BY model_name, horizon
