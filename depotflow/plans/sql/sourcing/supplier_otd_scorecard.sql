SELECT supplier_id, supplier_name, country, contracted_lead_time_days, total_orders,
       avg_actual_lt, std_actual_lt,
       total_delay_days / total_orders AS avg_delay_days,
       100 * on_time_orders / total_orders AS on_time_pct,
       total_spend,
       CASE WHEN on_time_pct >= 95 THEN 'preferred'
            WHEN on_time_pct >= 90 THEN 'standard' ELSE 'high_risk' END AS tier,
       row_number() OVER (ORDER BY on_time_pct, supplier_id) AS otd_rank
FROM {supplier_lead_times}
