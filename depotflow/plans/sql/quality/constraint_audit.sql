WITH findings(table_name, rule, column_name, violations) AS (
    SELECT 'daily_demand', 'not_null', 'demand_date', count(*) - count(demand_date)
    FROM daily_demand
    UNION ALL
    SELECT 'daily_demand', 'not_null', 'sku_id', count(*) - count(sku_id) FROM daily_demand
    UNION ALL
    SELECT 'daily_demand', 'not_null', 'warehouse_id', count(*) - count(warehouse_id)
    FROM daily_demand
    UNION ALL
    SELECT 'daily_demand', 'not_null', 'demand_units', count(*) - count(demand_units)
    FROM daily_demand
    UNION ALL
    SELECT 'daily_demand', 'not_null', 'sell_price', count(*) - count(sell_price) FROM daily_demand
    UNION ALL
    SELECT 'purchase_orders', 'not_null', 'actual_delivery_date', count(*)
    FROM purchase_orders WHERE actual_delivery_date IS NULL
    UNION ALL
    SELECT 'daily_demand', 'foreign_key', 'demand_date', count(demand_date)
    FROM daily_demand ANTI JOIN retail_calendar ON demand_date = date_id
    UNION ALL
    SELECT 'daily_demand', 'foreign_key', 'sku_id', count(sku_id)
    FROM daily_demand ANTI JOIN product_master USING (sku_id)
    UNION ALL
    SELECT 'daily_demand', 'foreign_key', 'warehouse_id', count(warehouse_id)
    FROM daily_demand ANTI JOIN warehouse_master USING (warehouse_id)
    UNION ALL
    SELECT 'purchase_orders', 'foreign_key', 'sku_id', count(sku_id)
    FROM purchase_orders ANTI JOIN product_master USING (sku_id)
    UNION ALL
    SELECT 'purchase_orders', 'foreign_key', 'warehouse_id', count(warehouse_id)
    FROM purchase_orders ANTI JOIN warehouse_master USING (warehouse_id)
    UNION ALL
    SELECT 'purchase_orders', 'foreign_key', 'supplier_id', count(supplier_id)
    FROM purchase_orders ANTI JOIN supplier_master USING (supplier_id)
    UNION ALL
    SELECT 'stock_counts', 'foreign_key', 'sku_id', count(sku_id)
    FROM stock_counts ANTI JOIN product_master USING (sku_id)
    UNION ALL
    SELECT 'stock_counts', 'foreign_key', 'warehouse_id', count(warehouse_id)
    FROM stock_counts ANTI JOIN warehouse_master USING (warehouse_id)
    UNION ALL
    SELECT 'product_master', 'foreign_key', 'preferred_supplier_id', count(preferred_supplier_id)
    FROM product_master ANTI JOIN supplier_master ON preferred_supplier_id = supplier_id
    UNION ALL
    SELECT 'daily_demand', 'unique', 'demand_id', count(*) - count(DISTINCT demand_id)
    FROM daily_demand
    UNION ALL
    SELECT 'purchase_orders', 'unique', 'po_id', count(*) - count(DISTINCT po_id)
    FROM purchase_orders
    UNION ALL
    SELECT 'stock_counts', 'unique', 'count_date,sku_id,warehouse_id',
           count(*) - count(DISTINCT (count_date, sku_id, warehouse_id))
    FROM stock_counts
    UNION ALL
    SELECT 'product_master', 'unique', 'sku_id', count(*) - count(DISTINCT sku_id)
    FROM product_master
    UNION ALL
    SELECT 'warehouse_master', 'unique', 'warehouse_id', count(*) - count(DISTINCT warehouse_id)
    FROM warehouse_master
    UNION ALL
    SELECT 'warehouse_master', 'unique', 'store_id', count(*) - count(DISTINCT store_id)
    FROM warehouse_master
    UNION ALL
    SELECT 'supplier_master', 'unique', 'supplier_id', count(*) - count(DISTINCT supplier_id)
    FROM supplier_master
    UNION ALL
    SELECT 'retail_calendar', 'unique', 'date_id', count(*) - count(DISTINCT date_id)
    FROM retail_calendar
)
SELECT *, violations = 0 AS passed FROM findings
