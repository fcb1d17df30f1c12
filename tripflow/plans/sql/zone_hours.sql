-- Trips per zone and hour in all months, with weather and weekday.
SELECT pickup_date, pickup_hour, pulocationid AS location_id, count(*) AS total_demand,
       temperature_2m AS temperature, precipitation, weathercode::DOUBLE AS weathercode, day_of_week,
       pickup_month, month(tpep_pickup_datetime) <= 3 AS in_training
FROM $trips_with_weather
GROUP BY ALL
