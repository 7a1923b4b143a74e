WITH placed AS {purchase_order_fact_load}
SELECT (SELECT count(*) FROM product_master) AS skus,
       (SELECT count(*) FROM warehouse_master) AS warehouses,
       (SELECT count(*) FROM supplier_master) AS suppliers,
       count(*) AS demand_rows, count(DISTINCT demand_date) AS demand_days,
       min(demand_date) AS first_date, max(demand_date) AS last_date,
       coalesce(sum(demand_units), 0)::BIGINT AS total_units,
       coalesce(sum(revenue), 0)::DECIMAL(28,2) AS total_revenue,
       avg((demand_units = 0)::INT) AS zero_demand_share,
       (SELECT count(*) FROM placed) AS po_count,
       (SELECT coalesce(sum(total_po_cost), 0) FROM placed)::DECIMAL(28,2) AS po_spend,
       (SELECT avg(is_on_time) FROM placed) AS on_time_rate
FROM {demand_fact_load}
