SELECT min(demand_date) AS cutoff
FROM (SELECT DISTINCT demand_date FROM {latest_demand} ORDER BY demand_date DESC LIMIT 28)
