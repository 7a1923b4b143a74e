SELECT supplier_id, warehouse_id, DATE '2025-09-28' AS order_date,
       DATE '2025-09-28' + contracted_lead_time_days AS expected_delivery_date,
       count(*) AS line_count, sum(recommended_qty)::BIGINT AS order_units,
       sum(order_value)::DECIMAL(28,2) AS order_value,
       min(priority_code) AS priority_code, min(action_rank) AS first_action_rank
FROM {dispatch_board} JOIN supplier_master USING (supplier_id)
GROUP BY ALL
