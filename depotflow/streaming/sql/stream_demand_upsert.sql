SELECT * EXCLUDE (unit_cost), (demand_units * sell_price)::DECIMAL(18,2) AS revenue,
       (revenue - demand_units * unit_cost)::DECIMAL(18,2) AS gross_profit
FROM {latest_demand}
