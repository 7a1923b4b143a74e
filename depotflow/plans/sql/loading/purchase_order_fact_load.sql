SELECT po_id, sku_id, warehouse_id, supplier_id, order_date,
       order_date + contracted_lead_time_days AS expected_delivery_date,
       actual_delivery_date, order_quantity,
       if(actual_delivery_date <= DATE '2025-09-28', order_quantity, 0) AS received_quantity,
       contracted_lead_time_days,
       (actual_delivery_date - order_date)::INT AS actual_lead_time_days,
       actual_lead_time_days - contracted_lead_time_days AS lead_time_variance_days,
       (lead_time_variance_days <= 0)::INT AS is_on_time,
       unit_cost::DECIMAL(18,2) AS unit_cost,
       (order_quantity * unit_cost)::DECIMAL(18,2) AS total_po_cost,
       if(actual_delivery_date <= DATE '2025-09-28', 'Delivered', 'In-Transit') AS status
FROM purchase_orders
JOIN product_master USING (sku_id)
JOIN warehouse_master USING (warehouse_id)
JOIN supplier_master USING (supplier_id)
WHERE actual_delivery_date IS NULL OR actual_delivery_date >= order_date
