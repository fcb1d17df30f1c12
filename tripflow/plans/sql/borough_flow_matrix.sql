-- Trips between boroughs; a trip counts once per pair of matching lookup rows.
SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS trips,
       avg(trip_duration) AS mean_duration, avg(finite_fare) AS mean_fare,
       count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS share
FROM $valid_trips
JOIN $dim_location AS origin ON pulocationid = origin.location_id
JOIN $dim_location AS destination ON dolocationid = destination.location_id
GROUP BY origin.borough, destination.borough
