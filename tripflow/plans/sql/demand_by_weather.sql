-- Trips per hour under each weather code and time of day.
SELECT weathercode, time_category, count(*) AS trips, count(DISTINCT (pickup_date, pickup_hour)) AS hour_count,
       trips / hour_count AS trips_per_hour, avg(trip_duration) AS mean_duration, avg(finite_fare) AS mean_fare
FROM $trips_with_weather
GROUP BY weathercode, time_category
