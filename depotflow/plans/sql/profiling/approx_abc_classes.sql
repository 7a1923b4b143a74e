SELECT *,
       sum(total_revenue) OVER (ORDER BY total_revenue DESC) / sum(total_revenue) OVER ()
            AS cum_revenue_share,
       CASE WHEN cum_revenue_share <= 0.80 THEN 'A'
            WHEN cum_revenue_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT sku_id, warehouse_id, sum(revenue)::DECIMAL(28,2) AS total_revenue
    FROM {demand_fact_load}
    GROUP BY ALL
)
WHERE total_revenue > 0
