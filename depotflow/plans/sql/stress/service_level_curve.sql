SELECT service_level_pct::INT AS service_level_pct, working_capital, avg_safety_stock
FROM {scenario_matrix_job}
WHERE scenario IN ('service_90', 'baseline', 'service_98', 'service_99')
