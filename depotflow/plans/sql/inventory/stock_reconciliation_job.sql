WITH periods AS (
    SELECT sku_id, warehouse_id, unit_cost,
           lag(count_date) OVER node AS opening_date, count_date AS closing_date,
           lag(on_hand_inventory) OVER node AS opening_stock, on_hand_inventory AS closing_stock
    FROM (SELECT DISTINCT * FROM stock_counts)
    JOIN product_master USING (sku_id)
    JOIN warehouse_master USING (warehouse_id)
    WINDOW node AS (PARTITION BY sku_id, warehouse_id ORDER BY count_date)
    QUALIFY opening_date IS NOT NULL
), sales AS (
    SELECT sku_id, warehouse_id, demand_date, coalesce(f.demand_units, e.demand_units) AS units
    FROM {demand_fact_load} f
    FULL JOIN {sales_export_load} e USING (sku_id, warehouse_id, demand_date)
), sold AS (
    SELECT sku_id, warehouse_id, closing_date, sum(units) AS units_out, count(*) AS days
    FROM periods JOIN sales USING (sku_id, warehouse_id)
    WHERE demand_date > opening_date AND demand_date <= closing_date
    GROUP BY ALL
), received AS (
    SELECT sku_id, warehouse_id, closing_date, sum(received_quantity) AS units_in
    FROM periods JOIN {purchase_order_fact_load} USING (sku_id, warehouse_id)
    WHERE actual_delivery_date > opening_date AND actual_delivery_date <= closing_date
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, opening_date, closing_date, opening_stock,
       coalesce(units_in, 0)::BIGINT AS received_units,
       coalesce(units_out, 0)::BIGINT AS sold_units,
       closing_stock, (closing_date - opening_date - coalesce(days, 0))::INT AS missing_days,
       closing_stock - (opening_stock + received_units - sold_units) AS variance_units,
       (variance_units * unit_cost)::DECIMAL(28,2) AS variance_value,
       CASE WHEN missing_days > 0 THEN 'incomplete' WHEN variance_units < 0 THEN 'loss'
            WHEN variance_units = 0 THEN 'balanced' ELSE 'gain' END AS status
FROM periods
LEFT JOIN sold USING (sku_id, warehouse_id, closing_date)
LEFT JOIN received USING (sku_id, warehouse_id, closing_date)
