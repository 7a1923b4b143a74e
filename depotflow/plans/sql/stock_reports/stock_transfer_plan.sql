WITH nodes AS (
    SELECT *, reorder_point + greatest(ceil(14 * mean_daily_demand)::BIGINT, 1) AS target
    FROM {described_nodes}
), offers AS (
    SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY units DESC, warehouse_id) AS upto
    FROM (SELECT *, least(on_hand_inventory - backorders, inventory_position) - target AS units
          FROM nodes)
    WHERE units > 0
), requests AS (
    SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY days_of_coverage, warehouse_id) AS upto
    FROM (SELECT *, target - inventory_position AS units FROM nodes)
    WHERE inventory_position <= reorder_point
)
SELECT o.sku_id, o.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id,
       (least(o.upto, r.upto) - greatest(o.upto - o.units, r.upto - r.units))::BIGINT
           AS transfer_units,
       (transfer_units * o.unit_cost)::DECIMAL(18,2) AS transfer_value
FROM offers o
JOIN requests r ON o.sku_id = r.sku_id AND o.upto > r.upto - r.units AND r.upto > o.upto - o.units
