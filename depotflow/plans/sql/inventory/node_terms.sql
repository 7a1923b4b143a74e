-- Each plannable node: demand mean d and deviation s, lead time l and its deviation v, pack b.
SELECT n.*, supplier_id, contracted_lead_time_days AS l, lead_time_std_days,
       lead_time_std_days::DOUBLE AS v, sqrt(l * s * s + d * d * v * v) AS spread,
       batch_order_multiple AS b, moq, fixed_ordering_cost, unit_cost, base_sell_price,
       annual_holding_cost_rate AS r
FROM (
    SELECT sku_id, warehouse_id, count(*) AS total_days, sum(demand_units)::BIGINT AS total_units,
           avg(demand_units) AS d, coalesce(stddev_samp(demand_units), 0.5) AS s
    FROM {latest_demand}
    GROUP BY ALL
) n
JOIN product_master USING (sku_id)
JOIN warehouse_master USING (warehouse_id)
JOIN supplier_master ON supplier_id = preferred_supplier_id
WHERE b >= 1 AND moq >= 1 AND l >= 0 AND fixed_ordering_cost >= 0
