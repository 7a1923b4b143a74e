SELECT *,
       lag(total_units) OVER timeline AS prev_units,
       100 * (total_units - prev_units) / nullif(prev_units, 0) AS growth_pct,
       avg(total_units) OVER (timeline ROWS 2 PRECEDING) AS rolling_3_avg_units
FROM (
    SELECT cal_year, cal_month, warehouse_id, category, warehouse_name, sales_region,
           sum(demand_units)::BIGINT AS total_units, sum(revenue)::DECIMAL(28,2) AS total_revenue,
           count(DISTINCT sku_id) AS active_skus
    FROM {demand_fact_load}
    JOIN retail_calendar ON date_id = demand_date
    JOIN product_master USING (sku_id)
    JOIN warehouse_master USING (warehouse_id)
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY warehouse_id, category ORDER BY cal_year, cal_month)
