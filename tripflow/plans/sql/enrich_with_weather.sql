-- The enriched stage.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       month, trip_duration, pickup_hour, time_category, trip_category,
       pickup_date AS taxi_date, pickup_hour AS taxi_hour, temperature_2m, precipitation, weathercode
FROM $trips_with_weather
