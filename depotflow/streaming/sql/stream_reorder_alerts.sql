WITH counts AS (
    SELECT sku_id, warehouse_id, count_date, reorder_point,
           on_hand_inventory + on_order_inventory - backorders AS stock,
           lead(count_date) OVER node AS next_date,
           count(*) FILTER (stock > reorder_point) OVER node AS recoveries
    FROM (SELECT DISTINCT * FROM stock_counts)
    JOIN {replenishment_parameters} USING (sku_id, warehouse_id)
    WINDOW node AS (PARTITION BY sku_id, warehouse_id ORDER BY count_date)
)
SELECT sku_id, warehouse_id, min(count_date) AS opened_date,
       last(next_date ORDER BY count_date) AS closed_date,
       count(*) AS low_counts, min(stock) AS lowest_position, reorder_point
FROM counts
WHERE stock <= reorder_point
GROUP BY sku_id, warehouse_id, reorder_point, recoveries
