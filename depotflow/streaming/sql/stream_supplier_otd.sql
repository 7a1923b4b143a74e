SELECT supplier_id, count(*) - count(days) AS open_orders,
       coalesce(sum(order_quantity) FILTER (days IS NULL), 0)::BIGINT AS open_units,
       count(days) AS dated_orders,
       count(*) FILTER (days > contracted_lead_time_days) AS late_orders,
       avg(days) AS avg_actual_lt, 1 - late_orders / nullif(dated_orders, 0) AS otd_rate
FROM (SELECT *, actual_delivery_date - order_date AS days FROM {po_updates_merge})
JOIN supplier_master USING (supplier_id)
WHERE coalesce(days, 0) >= 0
GROUP BY supplier_id
