WITH scores AS (
    SELECT * FROM {supplier_risk_scores}
), seconds AS (
    SELECT s.*, category_specialty AS category
    FROM scores s JOIN supplier_master USING (supplier_id)
    WHERE risk_tier IN ('low', 'moderate')
    QUALIFY row_number() OVER (
        PARTITION BY category_specialty
        ORDER BY s.contracted_lead_time_days, risk_score, supplier_id
    ) = 1
)
SELECT sku_id, warehouse_id, risky.supplier_id, second.supplier_id AS second_supplier_id,
       365 * mean_daily_demand AS annual_units,
       if(second.supplier_id IS NULL, 0, 0.30 * annual_units) AS moved_units,
       moved_units * unit_cost AS moved_spend,
       risky.contracted_lead_time_days - second.contracted_lead_time_days AS lead_days_saved,
       coalesce(moved_units * (second.otd_rate - risky.otd_rate), 0) AS late_units_avoided
FROM {replenishment_parameters}
JOIN product_master p USING (sku_id)
JOIN scores risky ON risky.supplier_id = p.preferred_supplier_id AND risky.risk_tier = 'high'
LEFT JOIN seconds AS second ON second.category = p.category
