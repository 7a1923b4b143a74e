WITH demand AS {latest_demand}, scored AS (
    SELECT *, last_day - (27 + 28 * ((last_day - demand_date) // 28))::INT AS cutoff
    FROM (SELECT *, max(demand_date) OVER () AS last_day FROM demand)
), scores AS (
    SELECT cutoff AS cutoff_date, model_name, count(*) AS points,
           sum(e.actual_units)::BIGINT AS actual_units,
           avg(absolute_error) AS mae, avg(-error) AS bias,
           100 * sum(absolute_error) / greatest(sum(e.actual_units), 1e-5) AS wape_pct
    FROM {baseline_errors} e
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY cutoff_date ORDER BY wape_pct, model_name)::INT
            AS model_rank
FROM scores
