SELECT demand_date, warehouse_id, count(*) AS skus_reported,
       count(*) FILTER (demand_units > 0) AS skus_sold, sum(demand_units)::BIGINT AS total_units,
       sum(demand_units * sell_price)::DECIMAL(28,2) AS total_revenue
FROM {latest_demand}
GROUP BY ALL
