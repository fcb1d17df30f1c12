-- Trips whose hour's oldest and newest readings differ.
WITH readings AS (FROM $weather_readings)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       oldest.temperature_2m AS old_temperature_2m, oldest.precipitation AS old_precipitation,
       oldest.weathercode AS old_weathercode, newest.temperature_2m, newest.precipitation, newest.weathercode
FROM readings AS oldest
JOIN readings AS newest USING (weather_date, weather_hour)
JOIN $valid_trips ON (pickup_date, pickup_hour) = (weather_date, weather_hour)
WHERE oldest.from_oldest = 1 AND newest.from_newest = 1
  AND (oldest.temperature_2m, oldest.precipitation, oldest.weathercode)
      IS DISTINCT FROM (newest.temperature_2m, newest.precipitation, newest.weathercode)
