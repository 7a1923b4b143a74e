SELECT sku_id, warehouse_id, count(*) AS reported_days,
       count(*) FILTER (demand_units > 0) AS selling_days,
       reported_days / nullif(selling_days, 0) AS days_per_sale,
       var_pop(nullif(demand_units, 0)) / avg(nullif(demand_units, 0)) ^ 2 AS size_cv_squared,
       coalesce(['smooth', 'erratic', 'intermittent', 'lumpy'][
           1 + (size_cv_squared > 0.49 - 1e-12)::INT + 2 * (days_per_sale > 1.32 - 1e-12)::INT
       ], 'no_sales') AS demand_pattern
FROM {latest_demand}
GROUP BY sku_id, warehouse_id
