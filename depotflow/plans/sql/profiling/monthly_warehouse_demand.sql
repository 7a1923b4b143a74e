SELECT last_day(demand_date) AS month_end, warehouse_id, sum(demand_units)::BIGINT AS total_units
FROM {latest_demand}
GROUP BY ALL
