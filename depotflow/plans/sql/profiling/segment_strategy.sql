SELECT sku_id, sku_name, category, total_revenue,
       100 * running_cents / all_cents AS cum_revenue_pct,
       (round(round(1e4 * std_daily_demand / nullif(mean_daily_demand, 0), 8))::BIGINT * 0.0001)
            ::DECIMAL(18,4) AS cv,
       CASE WHEN cum_revenue_pct <= 80 THEN 'A' WHEN cum_revenue_pct <= 95 THEN 'B' ELSE 'C' END
            AS abc_class,
       CASE WHEN cv <= 0.55 THEN 'X' WHEN cv <= 0.95 THEN 'Y' ELSE 'Z' END AS xyz_class,
       abc_class || xyz_class AS abc_xyz_segment,
       CASE abc_xyz_segment
           WHEN 'AX' THEN 'automate_lean' WHEN 'AY' THEN 'watch_closely'
           WHEN 'AZ' THEN 'tailored_buffer' WHEN 'BX' THEN 'review_periodically'
           WHEN 'BY' THEN 'standard_buffer' WHEN 'BZ' THEN 'combine_orders'
           WHEN 'CX' THEN 'buy_in_bulk' WHEN 'CY' THEN 'low_priority' ELSE 'phase_out'
       END AS strategy
FROM {sku_revenue_curve} JOIN product_master USING (sku_id)
