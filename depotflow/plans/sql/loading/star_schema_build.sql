SELECT sku_id, warehouse_id, item_id, category,
       count(*) AS total_days,
       count(*) FILTER (demand_units = 0) AS zero_days,
       sum(is_event)::BIGINT AS event_days,
       sum(is_weekend)::BIGINT AS weekend_days,
       sum(demand_units)::BIGINT AS total_units,
       sum(demand_units * coalesce(shelf_price, base_sell_price))::DECIMAL(28,2) AS revenue,
       sum(demand_units * unit_cost)::DECIMAL(28,2) AS cogs,
       (revenue - cogs)::DECIMAL(28,2) AS gross_profit
FROM {export_cells}
JOIN {product_catalog_build} USING (item_id)
GROUP BY sku_id, warehouse_id, item_id, category
