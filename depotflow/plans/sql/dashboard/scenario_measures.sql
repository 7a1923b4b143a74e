SELECT coalesce(scenario, 'All') AS selection,
       if(count(DISTINCT working_capital) = 1, min(working_capital), NULL) AS working_capital,
       if(count(DISTINCT annual_policy_cost) = 1, min(annual_policy_cost), NULL)
            AS annual_policy_cost,
       if(count(DISTINCT cost_gap) = 1, min(cost_gap), NULL) AS cost_gap,
       if(count(DISTINCT cost_gap_pct) = 1, min(cost_gap_pct), NULL) AS cost_gap_pct,
       if(count(DISTINCT at_risk_nodes) = 1, min(at_risk_nodes), NULL) AS at_risk_nodes
FROM {scenario_matrix_job}
GROUP BY ROLLUP (scenario)
