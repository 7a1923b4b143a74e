-- Replays the 28 days one by one.
WITH RECURSIVE pending AS (
    SELECT sku_id, warehouse_id, coalesce(actual_delivery_date, expected_delivery_date) AS due,
           sum(order_quantity)::BIGINT AS units
    FROM {purchase_order_fact_load}
    WHERE status = 'In-Transit' AND order_quantity > 0 AND order_date <= DATE '2025-09-28'
    GROUP BY ALL
), days AS (
    SELECT sku_id, warehouse_id, mean_daily_demand AS d, DATE '2025-09-28' AS day,
           greatest(0, on_hand_inventory - backorders) AS opening_stock, 0::BIGINT AS arrived,
           0::DECIMAL(28,3) AS lost, opening_stock::DECIMAL(28,3) AS stock
    FROM {inventory_snapshot_job}
    UNION ALL
    SELECT days.sku_id, days.warehouse_id, d, day + 1, opening_stock, coalesce(units, 0),
           greatest(0, d - stock - coalesce(units, 0)), greatest(0, stock + coalesce(units, 0) - d)
    FROM days
    LEFT JOIN pending p
           ON p.sku_id = days.sku_id AND p.warehouse_id = days.warehouse_id AND due = day + 1
    WHERE day < DATE '2025-09-28' + 28
), deliveries AS (
    SELECT sku_id, warehouse_id, sum(units) FILTER (due <= DATE '2025-09-28') AS overdue,
           min(due) FILTER (due > DATE '2025-09-28') AS next_delivery_date
    FROM pending
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, opening_stock, coalesce(overdue, 0)::BIGINT AS overdue_units,
       next_delivery_date, sum(arrived)::BIGINT AS inbound_units,
       sum(lost)::DECIMAL(28,3) AS lost_units, arg_max(stock, day) AS ending_stock,
       (count(*) FILTER (lost > 0))::INT AS short_days,
       min(day) FILTER (lost > 0) AS first_short_date,
       bool_or(lost > 0 AND coalesce(day < next_delivery_date, true))::INT AS runs_out_first
FROM days LEFT JOIN deliveries USING (sku_id, warehouse_id)
GROUP BY ALL
