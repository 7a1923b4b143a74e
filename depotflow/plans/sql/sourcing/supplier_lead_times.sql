-- Each supplier's valid orders that have a delivery date.
SELECT supplier_id, supplier_name, country, s.contracted_lead_time_days,
       count(*) AS total_orders,
       sum(is_on_time)::BIGINT AS on_time_orders,
       sum(lead_time_variance_days)::BIGINT AS total_delay_days,
       sum(total_po_cost)::DECIMAL(28,2) AS total_spend,
       avg(actual_lead_time_days) AS avg_actual_lt,
       stddev_samp(actual_lead_time_days) AS std_actual_lt,
       max(actual_lead_time_days) AS max_actual_lt
FROM {purchase_order_fact_load} JOIN supplier_master s USING (supplier_id)
WHERE actual_delivery_date IS NOT NULL
GROUP BY ALL
