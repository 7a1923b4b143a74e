WITH scored AS (
    SELECT * EXCLUDE (on_time_orders, total_delay_days),
           (round_even(10000 * on_time_orders / total_orders, 0)::BIGINT * 0.0001)::DECIMAL(18,4)
                AS otd_rate,
           (round_even(100 * total_delay_days / total_orders, 0)::BIGINT * 0.01)::DECIMAL(18,2)
                AS lt_bias_days,
           50 * (1 - otd_rate) + (30 * greatest(lt_bias_days, 0) + 20 * std_actual_lt)
                / nullif(contracted_lead_time_days, 0) AS points,
           (round_even(round(100 * points, 8), 0)::BIGINT * 0.01)::DECIMAL(18,2) AS risk_score
    FROM {supplier_lead_times}
)
SELECT * EXCLUDE (points),
       CASE WHEN risk_score < 6 THEN 'low' WHEN risk_score < 12 THEN 'moderate' ELSE 'high' END
            AS risk_tier,
       row_number() OVER (ORDER BY risk_score DESC NULLS LAST, supplier_id) AS risk_rank
FROM scored
