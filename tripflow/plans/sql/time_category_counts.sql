-- Trips per time of day.
SELECT time_category, count(*) AS count FROM $valid_trips GROUP BY ALL
