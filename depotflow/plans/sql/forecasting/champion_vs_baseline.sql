WITH models AS (
    SELECT model_name, avg(absolute_error) AS mae,
           100 * sum(absolute_error) / greatest(sum(actual_units), 1e-5) AS wape
    FROM {baseline_forecast_fact}
    GROUP BY ALL
)
SELECT model_name AS champion_model, wape AS champion_wape_pct, mae AS champion_mae,
       max(wape) FILTER (model_name = 'naive') OVER () AS naive_wape_pct,
       max(mae) FILTER (model_name = 'naive') OVER () AS naive_mae,
       naive_wape_pct - wape AS wape_gain_points, naive_mae - mae AS mae_gain
FROM models
ORDER BY wape, model_name
LIMIT 1
