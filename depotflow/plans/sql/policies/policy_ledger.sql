WITH policies AS {policy_table}, replayed AS (
    SELECT * FROM {latest_demand} WHERE demand_date >= {holdout_cutoff}
)
SELECT * FROM {replayed_days}
