-- Factors on demand (m), lead time (k) and holding rate (h), and the service level.
SELECT scenario, m::DOUBLE AS m, k::DOUBLE AS k, h::DOUBLE AS h, service_pct, z
FROM (VALUES
    ('baseline', 1, 1, 1, 95), ('demand_10', 1.1, 1, 1, 95), ('demand_20', 1.2, 1, 1, 95),
    ('demand_30', 1.3, 1, 1, 95), ('lead_20', 1, 1.2, 1, 95), ('lead_50', 1, 1.5, 1, 95),
    ('service_90', 1, 1, 1, 90), ('service_98', 1, 1, 1, 98), ('service_99', 1, 1, 1, 99),
    ('holding_25', 1, 1, 1.25, 95), ('holding_50', 1, 1, 1.5, 95), ('compound', 1.2, 1.5, 1, 95)
) settings(scenario, m, k, h, service_pct)
JOIN {normal_quantiles} USING (service_pct)
