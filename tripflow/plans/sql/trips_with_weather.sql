-- Valid trips with their pickup hour's reading, if there is one.
SELECT *, datetime IS NOT NULL AS has_reading
FROM $valid_trips
LEFT JOIN $load_hourly_weather ON (pickup_date, pickup_hour) = (weather_date, weather_hour)
