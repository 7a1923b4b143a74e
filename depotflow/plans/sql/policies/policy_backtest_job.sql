SELECT policy_name, count(DISTINCT (sku_id, warehouse_id)) AS nodes, count(*) AS total_observations,
       sum(is_stockout)::BIGINT AS stockout_occurrences,
       sum(demand_units)::BIGINT AS total_demand,
       sum(fulfilled_units)::BIGINT AS total_fulfilled,
       sum(lost_sales_units)::BIGINT AS total_lost_sales,
       sum(holding_cost)::DECIMAL(28,3) AS total_holding_cost,
       sum(ordering_cost)::DECIMAL(28,2) AS total_ordering_cost,
       sum(stockout_cost)::DECIMAL(28,2) AS total_stockout_cost,
       sum(total_cost)::DECIMAL(28,2) AS total_modeled_cost,
       avg(ending_inventory) AS avg_inventory,
       100 * total_fulfilled / nullif(total_demand, 0) AS fill_rate_pct,
       100 * avg(is_stockout) AS stockout_rate_pct,
       avg(ending_inventory * unit_cost) * nodes AS avg_working_capital
FROM {policy_ledger}
GROUP BY policy_name
