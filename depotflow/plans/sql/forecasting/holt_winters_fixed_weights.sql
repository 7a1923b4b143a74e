WITH RECURSIVE series AS (
    SELECT sku_id, warehouse_id, max(demand_date) AS last_date,
           list(demand_units::DOUBLE ORDER BY demand_date) AS y
    FROM {latest_demand}
    GROUP BY ALL
    HAVING count(*) >= 14
), state(sku_id, warehouse_id, t, level, trend, season) AS (
    SELECT sku_id, warehouse_id, 0, week_1, (week_2 - week_1) / 7, [x - week_1 FOR x IN y[1:7]]
    FROM (SELECT *, list_sum(y[1:7]) / 7 AS week_1, list_sum(y[8:14]) / 7 AS week_2 FROM series)
    UNION ALL
    SELECT sku_id, warehouse_id, t + 1, base + 0.1 * e, 0.98 * trend + 0.001 * e,
           list_append(season[2:], season[1] + 0.1 * e)
    FROM (
        SELECT state.*, level + 0.98 * trend AS base, y[t + 1] - base - season[1] AS e
        FROM state JOIN series USING (sku_id, warehouse_id)
        WHERE t < len(y)
    )
), ahead AS (
    SELECT *, unnest(range(1, 29))::INT AS step
    FROM state JOIN series USING (sku_id, warehouse_id)
    WHERE t = len(y)
)
SELECT sku_id, warehouse_id, step, last_date + step AS forecast_date,
       (round_even(round(1000 * greatest(
            0, level + 0.98 * (1 - pow(0.98, step)) / 0.02 * trend + season[(step - 1) % 7 + 1]
       ), 8), 0)::BIGINT * 0.001)::DECIMAL(18,3) AS forecast_units
FROM ahead
