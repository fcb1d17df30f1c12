-- Totals for every subset of the four dashboard dimensions.
SELECT lpad(bin(15 - grouping(pickup_month, pulocationid, time_category, trip_category)), 4, '0') AS grouped_by,
       pickup_month, pulocationid, time_category, trip_category, count(*) AS trips,
       coalesce(sum(finite_fare), 0) AS total_fare,
       coalesce(sum(trip_distance) FILTER (isfinite(trip_distance)), 0) AS total_distance,
       avg(trip_duration) AS mean_duration
FROM $valid_trips
GROUP BY CUBE (pickup_month, pulocationid, time_category, trip_category)
HAVING count(*) > 0
