-- The newest reading of each hour.
SELECT datetime, temperature_2m, precipitation, weathercode, weather_date, weather_hour
FROM $weather_readings
WHERE from_newest = 1
