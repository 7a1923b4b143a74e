SELECT sku_id, warehouse_id, sku_name, abc_class, days_of_coverage, inventory_capital_tied,
       mean_daily_demand
FROM {described_nodes}
