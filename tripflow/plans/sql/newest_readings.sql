-- The newest reading of each hour, with the payload it came from.
SELECT weather_date, weather_hour, temperature_2m, precipitation, weathercode, payload_id, fetched_at
FROM $weather_readings
WHERE from_newest = 1
