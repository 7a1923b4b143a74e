WITH terms(category, place, kept_pct, ordering_cost) AS (
    VALUES ('FOODS', 1, 72, 75), ('HOUSEHOLD', 2, 64, 90), ('HOBBIES', 3, 56, 110)
), items AS (
    SELECT item_id, arg_min(cat_id, store_id) AS category, arg_min(dept_id, store_id) AS department
    FROM store_sales_wide SEMI JOIN warehouse_master USING (store_id)
    GROUP BY item_id
), prices AS (
    SELECT item_id, round_even(sum(sell_price * 100)::BIGINT / count(sell_price), 0) AS mean_cents
    FROM (SELECT DISTINCT * FROM weekly_prices WHERE sell_price IS NOT NULL)
    SEMI JOIN warehouse_master USING (store_id)
    GROUP BY item_id
), pools AS (
    SELECT category_specialty AS category, list(supplier_id ORDER BY supplier_id) AS pool
    FROM supplier_master
    GROUP BY ALL
), costed AS (
    SELECT *, row_number() OVER (ORDER BY place, item_id) AS i,
           coalesce(mean_cents, 399)::BIGINT AS price_cents,
           greatest(50, round_even(price_cents * kept_pct / 100, 0))::BIGINT AS cost_cents
    FROM items JOIN terms USING (category) LEFT JOIN prices USING (item_id)
)
SELECT item_id, printf('SKU-%03d', i) AS sku_id, department || '_' || right(item_id, 3) AS sku_name,
       category, department,
       (price_cents * 0.01)::DECIMAL(18,2) AS base_sell_price,
       (cost_cents * 0.01)::DECIMAL(18,2) AS unit_cost,
       (100 - kept_pct) / 100 AS gross_margin_rate,
       pool[i % len(pool) + 1] AS preferred_supplier_id,
       (CASE WHEN cost_cents < 300 THEN 96 WHEN cost_cents < 1000 THEN 48 ELSE 24 END)::BIGINT
            AS moq,
       moq // 4 AS batch_order_multiple,
       ordering_cost::DECIMAL(18,2) AS fixed_ordering_cost
FROM costed LEFT JOIN pools USING (category)
