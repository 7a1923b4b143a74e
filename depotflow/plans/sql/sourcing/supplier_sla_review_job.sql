WITH due AS (
    SELECT *, date_trunc('month', expected_delivery_date)::DATE AS month_start,
           status = 'In-Transit' AS overdue,
           status = 'Delivered' AND actual_delivery_date > expected_delivery_date AS late,
           if(overdue, DATE '2025-09-28', actual_delivery_date) - expected_delivery_date AS delay
    FROM {purchase_order_fact_load}
    WHERE expected_delivery_date <= DATE '2025-09-28'
), months AS (
    SELECT supplier_id, month_start, count(*) AS due_orders,
           count(*) FILTER (NOT overdue AND NOT late) AS on_time_orders,
           count(*) FILTER (late) AS late_orders, count(*) FILTER (overdue) AS overdue_orders,
           sum(if(overdue OR late, total_po_cost, 0))::DECIMAL(28,2) AS missed_spend,
           sum(if(overdue OR late, delay, 0))::BIGINT AS delay_days,
           on_time_orders / due_orders AS compliance_rate,
           target_on_time_rate::DECIMAL(18,4) AS target_on_time_rate,
           (on_time_orders < due_orders * s.target_on_time_rate)::INT AS is_breach
    FROM due JOIN supplier_master s USING (supplier_id)
    GROUP BY supplier_id, month_start, s.target_on_time_rate
), spells AS (
    SELECT *, sum(1 - is_breach) OVER (PARTITION BY supplier_id ORDER BY month_start) AS spell
    FROM months
)
SELECT * EXCLUDE (spell),
       (sum(is_breach) OVER (PARTITION BY supplier_id, spell ORDER BY month_start))::INT
           AS breach_streak
FROM spells
