-- The weather of each hour with a trip.
SELECT pickup_date, pickup_hour, temperature_2m AS temperature, precipitation, weathercode
FROM $trips_with_weather
GROUP BY ALL
