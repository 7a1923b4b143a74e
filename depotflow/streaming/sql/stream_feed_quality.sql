SELECT received_at::DATE AS received_date,
       sum(copies)::BIGINT AS rows_received, sum(copies - 1)::BIGINT AS resent_rows,
       count(*) FILTER (demand_date IS NULL OR sku_id IS NULL OR warehouse_id IS NULL
                        OR demand_units IS NULL OR sell_price IS NULL) AS incomplete_rows,
       count(*) FILTER (
           demand_date IS NOT NULL AND demand_date NOT IN (SELECT date_id FROM retail_calendar)
           OR sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM product_master)
           OR warehouse_id IS NOT NULL
              AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse_master)
       ) AS unknown_key_rows,
       count(*) FILTER (demand_units < 0) AS negative_rows,
       count(*) FILTER (received_at::DATE - demand_date > 1) AS late_rows
FROM (SELECT *, count(*) AS copies FROM daily_demand GROUP BY ALL)
GROUP BY received_date
