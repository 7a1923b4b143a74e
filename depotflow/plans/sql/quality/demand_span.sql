-- The calendar dates from the first to the last date of the whole demand.
SELECT date_id AS demand_date
FROM retail_calendar
WHERE date_id >= (SELECT min(demand_date) FROM {latest_demand})
  AND date_id <= (SELECT max(demand_date) FROM {latest_demand})
