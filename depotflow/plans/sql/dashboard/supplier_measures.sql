SELECT ['cell', 'supplier', 'warehouse', 'total'][grouping(o.supplier_id, o.warehouse_id) + 1]
            AS grain,
       coalesce(o.supplier_id, 'All') AS supplier_id,
       coalesce(o.warehouse_id, 'All') AS warehouse_id,
       count(*) AS po_count, sum(total_po_cost)::DECIMAL(28,2) AS po_spend,
       count(*) FILTER (is_on_time = 0) AS late_pos, coalesce(avg(is_on_time), 0) AS otd_rate,
       avg(actual_lead_time_days) AS avg_actual_lt,
       avg(contracted_lead_time_days) FILTER (actual_delivery_date IS NOT NULL)
            AS avg_contracted_lt,
       avg(lead_time_variance_days) AS avg_delay_days
FROM {purchase_order_fact_load} o
GROUP BY CUBE (o.supplier_id, o.warehouse_id)
HAVING count(*) > 0
