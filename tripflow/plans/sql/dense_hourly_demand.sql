-- The demand table with a row for each of its zones in each of its hours.
WITH demand AS (FROM $hourly_demand), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT location_id) FROM demand)) AS location_id
    FROM (SELECT DISTINCT * EXCLUDE (location_id, total_demand) FROM demand)
)
SELECT pickup_date, pickup_hour, location_id, coalesce(total_demand, 0) AS total_demand,
       grid.temperature, grid.precipitation, grid.weathercode, grid.day_of_week
FROM grid LEFT JOIN demand USING (pickup_date, pickup_hour, location_id)
