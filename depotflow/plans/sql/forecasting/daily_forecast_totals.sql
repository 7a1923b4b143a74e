SELECT forecast_date, model_name, count(*) AS nodes, sum(actual_units)::BIGINT AS actual_units,
       sum(forecast_units)::DECIMAL(28,3) AS forecast_units
FROM {baseline_forecast_fact}
GROUP BY ALL
