-- Runs of hours with trips but no reading.
WITH uncovered AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
    FROM $trips_with_weather
    WHERE NOT has_reading
    GROUP BY ALL
)
SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       sum(trips)::BIGINT AS trips
FROM (SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run FROM uncovered)
GROUP BY run
