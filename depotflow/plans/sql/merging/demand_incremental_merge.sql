WITH feed AS (
    SELECT *,
           CASE WHEN received_at < DATE '2025-09-01' THEN 1
                WHEN received_at < DATE '2025-09-15' THEN 2
                WHEN received_at < DATE '2025-09-29' THEN 3 ELSE 4 END AS batch_no,
           coalesce(demand_units >= 0
                AND sku_id IN (SELECT sku_id FROM product_master)
                AND warehouse_id IN (SELECT warehouse_id FROM warehouse_master)
                AND demand_date IN (SELECT date_id FROM retail_calendar), false) AS accepted
    FROM daily_demand
), winners AS (
    SELECT batch_no, demand_date, sku_id, warehouse_id,
           max(demand_id) AS id, arg_max(demand_units, demand_id) AS units
    FROM feed WHERE accepted GROUP BY ALL
), steps AS (
    SELECT *, max(id) OVER earlier AS stored_id, arg_max(units, id) OVER earlier AS stored_units
    FROM winners
    WINDOW earlier AS (PARTITION BY demand_date, sku_id, warehouse_id ORDER BY batch_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), changes AS (
    SELECT batch_no, count(*) FILTER (stored_id IS NULL) AS inserted, count(stored_id) AS updated,
           sum(units - coalesce(stored_units, 0)) AS added_units
    FROM steps WHERE stored_id IS NULL OR id > stored_id GROUP BY ALL
), reads AS (
    SELECT batch_no, count(*) AS n, count(*) FILTER (NOT accepted) AS rejected
    FROM feed GROUP BY ALL
)
SELECT batch_no, coalesce(n, 0) AS rows_read, coalesce(rejected, 0) AS rows_rejected,
       coalesce(inserted, 0) AS keys_inserted, coalesce(updated, 0) AS keys_updated,
       coalesce(sum(inserted) OVER (ORDER BY batch_no), 0)::BIGINT AS table_rows,
       coalesce(sum(added_units) OVER (ORDER BY batch_no), 0)::BIGINT AS table_units
FROM (VALUES (1), (2), (3), (4)) batches(batch_no)
LEFT JOIN reads USING (batch_no)
LEFT JOIN changes USING (batch_no)
