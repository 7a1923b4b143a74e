SELECT policy_name, warehouse_id, category, warehouse_name,
       sum(l.demand_units)::BIGINT AS demand_units,
       sum(l.fulfilled_units)::BIGINT AS fulfilled_units,
       sum(lost_sales_units)::BIGINT AS lost_sales_units,
       100 * sum(l.fulfilled_units) / nullif(sum(l.demand_units), 0) AS fill_rate_pct,
       sum(holding_cost)::DECIMAL(28,3) AS holding_cost,
       sum(ordering_cost)::DECIMAL(28,2) AS ordering_cost,
       sum(stockout_cost)::DECIMAL(28,2) AS stockout_cost,
       sum(total_cost)::DECIMAL(28,2) AS total_cost
FROM {policy_ledger} l
JOIN product_master USING (sku_id)
JOIN warehouse_master USING (warehouse_id)
GROUP BY ALL
