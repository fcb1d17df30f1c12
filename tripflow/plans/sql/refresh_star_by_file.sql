-- Hours numbered by the first file that holds them, then by time.
SELECT row_number() OVER (ORDER BY min(source_file), pickup_date, pickup_hour) AS time_id,
       pickup_date, pickup_hour, min(source_file) AS first_file, count(*) AS trips,
       temperature_2m AS temperature, precipitation, weathercode
FROM $trips_with_weather
GROUP BY pickup_date, pickup_hour, temperature_2m, precipitation, weathercode
