SELECT coalesce(sum(n), 0)::BIGINT AS total_rows,
       count(*) AS distinct_keys,
       total_rows - distinct_keys AS duplicate_rows,
       count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - ids), 0)::BIGINT AS resent_rows,
       duplicate_rows - resent_rows AS correction_rows,
       duplicate_rows = 0 AS passed
FROM (
    SELECT count(*) AS n, count(DISTINCT demand_id) AS ids
    FROM daily_demand
    GROUP BY demand_date, sku_id, warehouse_id
)
