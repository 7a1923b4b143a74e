SELECT date_trunc('month', received_at)::DATE AS received_month,
       CASE WHEN demand_date IS NULL OR sku_id IS NULL OR warehouse_id IS NULL THEN 'missing_key'
            WHEN demand_units IS NULL THEN 'missing_units'
            WHEN demand_units < 0 THEN 'negative_units'
            WHEN demand_date NOT IN (SELECT date_id FROM retail_calendar) THEN 'unknown_date'
            WHEN sku_id NOT IN (SELECT sku_id FROM product_master) THEN 'unknown_sku'
            WHEN warehouse_id NOT IN (SELECT warehouse_id FROM warehouse_master)
                THEN 'unknown_warehouse'
       END AS reason,
       count(*) AS rejected_rows,
       coalesce(sum(demand_units) FILTER (demand_units > 0), 0)::BIGINT AS rejected_units
FROM daily_demand
WHERE reason IS NOT NULL
GROUP BY received_month, reason
