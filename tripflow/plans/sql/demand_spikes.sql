-- Each zone-hour against the same zone, weekday and hour on other dates.
SELECT pickup_date, pickup_hour, location_id, total_demand,
       count(total_demand) OVER peers AS peer_count, avg(total_demand) OVER peers AS usual_demand,
       coalesce(total_demand >= usual_demand + 3 * sqrt(usual_demand), false) AS is_spike
FROM $zone_hours
WINDOW peers AS (
    PARTITION BY location_id, day_of_week, pickup_hour
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
