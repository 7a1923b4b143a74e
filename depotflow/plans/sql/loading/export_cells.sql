-- The usable cells of the store export at known stores, with their shelf price if there is one.
SELECT c.date_id AS demand_date, s.item_id, w.warehouse_id, s.demand_units,
       p.sell_price AS shelf_price,
       coalesce(c.event_name_1, 'None') AS event_name,
       (coalesce(c.event_name_1, 'None') <> 'None')::INT AS is_event,
       (c.wday IN (1, 2))::INT AS is_weekend
FROM (
    SELECT DISTINCT item_id, store_id, label, demand_units
    FROM (UNPIVOT store_sales_wide ON COLUMNS('^d_[0-9]+$') INTO NAME label VALUE demand_units)
) s
JOIN warehouse_master w ON w.store_id = s.store_id
JOIN retail_calendar c ON c.d = s.label
LEFT JOIN (SELECT DISTINCT * FROM weekly_prices) p
    ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk
WHERE s.demand_units >= 0 AND substr(s.label, 3)::INT BETWEEN 1184 AND 1913
