SELECT abc_class, xyz_class, count(*) AS nodes,
       sum(on_hand_inventory * unit_cost)::DECIMAL(28,2) AS inventory_value
FROM {described_nodes}
GROUP BY ALL
