WITH demand AS {latest_demand}, scored AS (
    SELECT * FROM (SELECT *, {holdout_cutoff} AS cutoff FROM demand) WHERE demand_date >= cutoff
)
SELECT * EXCLUDE (cutoff) FROM {baseline_errors}
