SELECT sku_id, warehouse_id, warehouse_name, sku_name,
       on_hand_inventory, on_order_inventory, backorders, lead_time_days,
       (mean_daily_demand * lead_time_days)::DECIMAL(18,3) AS lead_time_demand,
       safety_stock_variable_lt AS safety_stock, reorder_point,
       (round(10000 * on_hand_inventory
            / nullif(1000 * mean_daily_demand, 0)::BIGINT)::BIGINT * 0.1)
            ::DECIMAL(18,1) AS days_until_stockout,
       CASE WHEN on_hand_inventory <= 0 THEN 'stocked_out'
            WHEN on_hand_inventory < lead_time_demand THEN 'out_before_delivery'
            WHEN inventory_position <= reorder_point THEN 'below_rop' ELSE 'safe' END AS status,
       row_number() OVER (ORDER BY days_until_stockout NULLS FIRST, sku_id, warehouse_id)
            AS urgency_rank
FROM {described_nodes}
WHERE is_stockout_risk = 1 OR is_below_rop = 1
