WITH policies AS {policy_table}, replayed AS {latest_demand}
SELECT sku_id, warehouse_id, policy_name, count(*) AS total_days,
       sum(is_stockout)::BIGINT AS stockout_days,
       count(*) FILTER (po_placed_units > 0) AS orders_placed,
       sum(demand_units)::BIGINT AS total_demand,
       sum(fulfilled_units)::BIGINT AS total_fulfilled,
       sum(lost_sales_units)::BIGINT AS total_lost_sales,
       sum(po_received_units)::BIGINT AS total_received,
       arg_max(ending_inventory, demand_date) AS final_inventory,
       arg_max(ending_on_order, demand_date) AS final_on_order,
       sum(total_cost)::DECIMAL(28,2) AS total_cost
FROM {replayed_days}
GROUP BY ALL
