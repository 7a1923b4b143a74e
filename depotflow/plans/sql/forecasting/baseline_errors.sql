-- The three baseline forecasts and their errors. The including statement defines "demand", and
-- "scored": the demand rows to forecast, each with the cutoff before which its model may look.
WITH history AS (
    SELECT sku_id, warehouse_id, cutoff, demand_date, demand_units,
           row_number() OVER (
               PARTITION BY sku_id, warehouse_id, cutoff ORDER BY demand_date DESC) AS age
    FROM (SELECT DISTINCT sku_id, warehouse_id, cutoff FROM scored)
    JOIN demand USING (sku_id, warehouse_id)
    WHERE demand_date < cutoff
), levels AS (
    SELECT sku_id, warehouse_id, cutoff,
           1000 * max(demand_units) FILTER (age = 1) AS last_value,
           round_even(1000 * sum(demand_units) / count(*), 0)::BIGINT AS overall,
           round_even(1000 * sum(demand_units) FILTER (age <= 14) / least(count(*), 14), 0)::BIGINT
                AS recent
    FROM history GROUP BY ALL
), last_week AS (
    SELECT sku_id, warehouse_id, cutoff, isodow(demand_date) AS weekday,
           1000 * arg_min(demand_units, age) AS same_day
    FROM history WHERE age <= 7 GROUP BY ALL
), thousandths AS (
    SELECT demand_date, sku_id, warehouse_id, cutoff, demand_units,
           unnest(['naive', 'seasonal_naive', 'trailing_mean']) AS model_name,
           unnest([last_value, coalesce(same_day, overall), recent]) AS forecast
    FROM (SELECT *, isodow(demand_date) AS weekday FROM scored)
    JOIN levels USING (sku_id, warehouse_id, cutoff)
    LEFT JOIN last_week USING (sku_id, warehouse_id, cutoff, weekday)
)
SELECT cutoff, demand_date AS forecast_date, sku_id, warehouse_id, model_name,
       CASE WHEN demand_date - cutoff < 7 THEN 7 WHEN demand_date - cutoff < 14 THEN 14 ELSE 28 END
            AS horizon_days,
       (forecast * 0.001)::DECIMAL(18,3) AS forecast_units,
       demand_units AS actual_units,
       (demand_units - forecast_units)::DECIMAL(18,3) AS error,
       abs(demand_units - forecast_units)::DECIMAL(18,3) AS absolute_error,
       (round_even(pow(1000 * demand_units - forecast, 2) / 1000, 0)::BIGINT * 0.001)::DECIMAL(28,3)
            AS squared_error
FROM thousandths
