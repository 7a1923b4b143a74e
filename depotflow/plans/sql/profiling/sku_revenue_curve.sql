-- Each selling SKU's totals, and the revenue in cents of it and all SKUs that earn more.
SELECT *,
       sum(total_revenue * 100) OVER (ORDER BY total_revenue DESC, sku_id)::BIGINT AS running_cents,
       nullif(sum(total_revenue * 100) OVER (), 0)::BIGINT AS all_cents
FROM (
    SELECT sku_id, sum(revenue)::DECIMAL(28,2) AS total_revenue,
           sum(cogs)::DECIMAL(28,2) AS total_cogs,
           sum(demand_units)::BIGINT AS total_units, count(*) AS total_days,
           count(*) FILTER (demand_units = 0) AS zero_demand_days,
           zero_demand_days / total_days AS zero_demand_ratio,
           avg(demand_units) AS mean_daily_demand, stddev_samp(demand_units) AS std_daily_demand
    FROM {demand_fact_load}
    GROUP BY sku_id
)
