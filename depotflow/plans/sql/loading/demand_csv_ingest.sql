WITH split AS (
    SELECT line_id, file_name,
           regexp_replace(line_text, '\r\z', '') || ',' AS line,
           regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS field
    FROM demand_file_lines
    WHERE line_no <> 1
), judged AS (
    SELECT *, CASE
        WHEN line IS NULL OR len(raw) <> 6 OR array_to_string(raw, ',') || ',' <> line
            THEN 'bad_shape'
        WHEN NOT regexp_full_match(field[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR coalesce(year(try_cast(field[1] AS DATE)), 0) < 1 THEN 'bad_date'
        WHEN field[2] = '' OR field[3] = '' THEN 'missing_key'
        WHEN NOT regexp_full_match(field[4], '[0-9]{1,9}') THEN 'bad_units'
        WHEN field[5] <> '' AND NOT regexp_full_match(field[5], '[0-9]{1,8}(\.[0-9]{1,2})?')
            THEN 'bad_price'
        ELSE 'ok' END AS status,
        if(status = 'ok', field, NULL) AS good
    FROM split
)
SELECT line_id, file_name, status,
       good[1]::DATE AS demand_date, good[2] AS sku_id, good[3] AS warehouse_id,
       good[4]::BIGINT AS demand_units, nullif(good[5], '')::DECIMAL(18,2) AS sell_price,
       if(good[6] = '', 'None', good[6]) AS event_name
FROM judged
