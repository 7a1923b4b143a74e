SELECT demand_date, sku_id, warehouse_id, demand_units, sell_price, unit_cost,
       (demand_units * sell_price)::DECIMAL(18,2) AS revenue,
       (demand_units * unit_cost)::DECIMAL(18,2) AS cogs,
       (demand_units * (sell_price - unit_cost))::DECIMAL(18,2) AS gross_profit,
       coalesce(event_name_1, 'None') AS event_name,
       (coalesce(event_name_1, 'None') <> 'None')::INT AS is_event,
       (wday IN (1, 2))::INT AS is_weekend
FROM {latest_demand}
JOIN retail_calendar ON date_id = demand_date
