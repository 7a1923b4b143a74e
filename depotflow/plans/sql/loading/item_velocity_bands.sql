WITH known AS (
    SELECT * FROM store_sales_wide SEMI JOIN warehouse_master USING (store_id)
), sold AS (
    SELECT item_id, sum(units) AS units
    FROM (
        SELECT DISTINCT item_id, store_id, label, units
        FROM (UNPIVOT known ON COLUMNS('^d_[0-9]+$') INTO NAME label VALUE units)
    )
    WHERE units > 0 AND substr(label, 3)::INT BETWEEN 1184 AND 1913
    GROUP BY item_id
), items AS (
    SELECT item_id, arg_min(cat_id, store_id) AS category, arg_min(dept_id, store_id) AS department,
           coalesce(max(units), 0)::BIGINT AS total_units
    FROM known LEFT JOIN sold USING (item_id)
    GROUP BY item_id
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n,
           row_number() OVER (PARTITION BY category ORDER BY total_units DESC, item_id)
                AS velocity_rank
    FROM items
)
SELECT * EXCLUDE (n),
       CASE WHEN velocity_rank <= 15 * n // 100 THEN 'fast'
            WHEN velocity_rank <= 65 * n // 100 THEN 'medium' ELSE 'slow' END AS band
FROM ranked
