SELECT policy_name, unnest(['holding', 'ordering', 'stockout']) AS cost_type,
       unnest([total_holding_cost, total_ordering_cost, total_stockout_cost])::DECIMAL(28,3)
            AS amount
FROM {policy_backtest_job}
