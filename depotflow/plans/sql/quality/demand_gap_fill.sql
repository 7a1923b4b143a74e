WITH demand AS {latest_demand}, grid AS (
    SELECT unnest((SELECT list(demand_date) FROM {demand_span})) AS demand_date, *
    FROM (SELECT DISTINCT sku_id, warehouse_id FROM demand)
)
SELECT grid.*, coalesce(demand_units, 0) AS demand_units, (demand_id IS NULL)::INT AS is_filled
FROM grid LEFT JOIN demand USING (demand_date, sku_id, warehouse_id)
