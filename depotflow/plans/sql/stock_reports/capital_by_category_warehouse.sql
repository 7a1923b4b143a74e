SELECT category, warehouse_id, warehouse_name, count(*) AS nodes,
       sum(inventory_capital_tied)::DECIMAL(28,2) AS capital_tied
FROM {described_nodes}
GROUP BY ALL
