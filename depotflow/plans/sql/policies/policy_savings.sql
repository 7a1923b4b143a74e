SELECT coalesce(sum(total_cost) FILTER (policy_name = 'baseline'), 0)::DECIMAL(28,2)
            AS baseline_cost,
       coalesce(sum(total_cost) FILTER (policy_name = 'optimized'), 0)::DECIMAL(28,2)
            AS optimized_cost,
       (baseline_cost - optimized_cost)::DECIMAL(28,2) AS savings,
       100 * savings / nullif(baseline_cost, 0) AS savings_pct
FROM {policy_ledger}
