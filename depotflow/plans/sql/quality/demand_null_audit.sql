WITH priced AS (
    SELECT demand_date, sku_id, warehouse_id, demand_units, sell_price, unit_cost,
           demand_units * sell_price AS revenue, demand_units * unit_cost AS cogs
    FROM daily_demand LEFT JOIN product_master USING (sku_id)
), counts AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM priced
)
SELECT column_name, total_rows - filled AS null_count, total_rows, filled = total_rows AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
