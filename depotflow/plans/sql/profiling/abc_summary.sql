SELECT abc_class, count(*) AS sku_count, sum(total_revenue)::DECIMAL(28,2) AS total_revenue,
       sum(total_units)::BIGINT AS total_units, max(cum_revenue_share) AS revenue_share
FROM {sku_profiling_job}
WHERE abc_class IS NOT NULL
GROUP BY abc_class
