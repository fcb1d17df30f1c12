-- Hours with readings that disagree.
SELECT weather_date, weather_hour, count(*) AS readings,
       count(DISTINCT (temperature_2m, precipitation, weathercode)) AS versions,
       count(DISTINCT payload_id) AS payloads, arg_min(payload_id, from_newest) AS winning_payload_id
FROM $weather_readings
GROUP BY ALL
HAVING versions > 1
