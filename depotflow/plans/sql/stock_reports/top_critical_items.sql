SELECT sku_id, row_number() OVER (ORDER BY stock_ratio, sku_id)::INT AS critical_rank,
       * EXCLUDE (sku_id)
FROM (
    SELECT sku_id, sku_name, sum(on_hand_inventory)::BIGINT AS on_hand_units,
           sum(reorder_point)::BIGINT AS reorder_point_units,
           sum(safety_stock_variable_lt)::BIGINT AS safety_stock_units,
           on_hand_units / nullif(reorder_point_units, 0) AS stock_ratio
    FROM {described_nodes}
    GROUP BY sku_id, sku_name
)
WHERE reorder_point_units <> 0
QUALIFY critical_rank <= 15
