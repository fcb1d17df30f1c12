-- Trips per pickup borough.
SELECT borough, sum(total_trip)::BIGINT AS total_trip FROM $daily_trips_per_borough GROUP BY ALL
