-- Trips per pickup zone.
SELECT pulocationid, count(*) AS total_trip FROM $valid_trips GROUP BY ALL
