-- The daily ledger. The including statement defines "policies", and "replayed": the demand rows.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT sku_id, warehouse_id, demand_date, demand_units,
           row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY demand_date) AS step
    FROM replayed
), state AS (
    SELECT sku_id, warehouse_id, policy_name, reorder_point, order_qty, lead_days,
           0::BIGINT AS step, 0::BIGINT AS received, 0::BIGINT AS beginning,
           opening_stock AS ending,
           false AS ordered, []::BIGINT[] AS due
    FROM policies
    UNION ALL
    SELECT sku_id, warehouse_id, policy_name, reorder_point, order_qty, lead_days,
           today, arrived, available, remaining, reorder,
           if(reorder, list_append(still_due, today + lead_days), still_due)
    FROM (
        SELECT state.*, steps.step AS today,
               [day FOR day IN due IF day > steps.step] AS still_due,
               order_qty * (len(due) - len(still_due)) AS arrived,
               ending + arrived AS available,
               greatest(0, available - demand_units) AS remaining,
               remaining + order_qty * len(still_due) <= reorder_point AS reorder
        FROM state
        JOIN steps ON steps.sku_id = state.sku_id AND steps.warehouse_id = state.warehouse_id
                  AND steps.step = state.step + 1
    )
)
SELECT demand_date, sku_id, warehouse_id, policy_name,
       received AS po_received_units, beginning AS beginning_inventory, demand_units,
       beginning - ending AS fulfilled_units, demand_units - fulfilled_units AS lost_sales_units,
       ending AS ending_inventory, if(ordered, state.order_qty, 0) AS po_placed_units,
       state.order_qty * len(due) AS ending_on_order, (lost_sales_units > 0)::INT AS is_stockout,
       unit_cost,
       (round_even(ending * (100 * unit_cost)::BIGINT * (10000 * holding_rate)::BIGINT / 365000, 0)
            ::BIGINT * 0.001)::DECIMAL(18,3) AS holding_cost,
       if(ordered, fixed_ordering_cost, 0)::DECIMAL(18,2) AS ordering_cost,
       (lost_sales_units * stockout_penalty)::DECIMAL(18,2) AS stockout_cost,
       (round_even((1000 * (holding_cost + ordering_cost + stockout_cost))::BIGINT / 10, 0)
            ::BIGINT * 0.01)::DECIMAL(18,2) AS total_cost
FROM state
JOIN steps USING (sku_id, warehouse_id, step)
JOIN policies USING (sku_id, warehouse_id, policy_name)
