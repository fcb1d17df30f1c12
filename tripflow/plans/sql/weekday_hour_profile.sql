-- Each zone's trips per hour of the week.
SELECT pulocationid AS location_id, day_of_week, pickup_hour, count(*) AS trips,
       count(*) / sum(count(*)) OVER same_zone AS share,
       row_number() OVER (same_zone ORDER BY count(*) DESC, day_of_week, pickup_hour) = 1 AS is_peak
FROM $valid_trips
GROUP BY pulocationid, day_of_week, pickup_hour
WINDOW same_zone AS (PARTITION BY pulocationid)
