SELECT *, expected_days - days_present AS missing_days, expected_days = days_present AS passed
FROM (
    SELECT sku_id, warehouse_id, min(demand_date) AS first_date, max(demand_date) AS last_date,
           count(*) AS days_present, (SELECT count(*) FROM {demand_span}) AS expected_days
    FROM {latest_demand}
    GROUP BY sku_id, warehouse_id
)
