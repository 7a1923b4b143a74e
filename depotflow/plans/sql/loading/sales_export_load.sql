SELECT demand_date, sku_id, warehouse_id, demand_units,
       coalesce(shelf_price, base_sell_price)::DECIMAL(18,2) AS sell_price,
       unit_cost::DECIMAL(18,2) AS unit_cost,
       (demand_units * sell_price)::DECIMAL(18,2) AS revenue,
       (demand_units * unit_cost)::DECIMAL(18,2) AS cogs,
       (revenue - cogs)::DECIMAL(18,2) AS gross_profit,
       event_name, is_event, is_weekend
FROM {export_cells}
JOIN product_master USING (item_id)
