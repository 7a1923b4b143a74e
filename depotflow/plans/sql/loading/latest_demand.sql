-- The accepted feed row with the highest id for each date and node.
SELECT f.demand_date, f.sku_id, f.warehouse_id, f.demand_id, f.demand_units,
       coalesce(f.sell_price, p.base_sell_price)::DECIMAL(18,2) AS sell_price,
       p.unit_cost::DECIMAL(18,2) AS unit_cost
FROM daily_demand f
JOIN product_master p USING (sku_id)
WHERE f.demand_units >= 0
  AND f.warehouse_id IN (SELECT warehouse_id FROM warehouse_master)
  AND f.demand_date IN (SELECT date_id FROM retail_calendar)
QUALIFY row_number() OVER (
    PARTITION BY f.demand_date, f.sku_id, f.warehouse_id ORDER BY f.demand_id DESC) = 1
