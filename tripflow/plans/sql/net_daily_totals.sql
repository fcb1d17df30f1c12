-- Daily trips and fares per zone, with and without repeated and reversed charges.
WITH trips AS (
    SELECT *, 1 < row_number() OVER (PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                                                  dolocationid, trip_distance, fare_amount) AS is_repeat,
           NOT is_repeat AND reversals IS NULL AS stands
    FROM $valid_trips NATURAL LEFT JOIN $reversed_fares
)
SELECT pickup_date, pulocationid AS location_id, count(*) AS recorded_trips,
       count(*) FILTER (is_repeat) AS repeated_trips, count(*) FILTER (NOT is_repeat AND NOT stands) AS reversed_trips,
       count(*) FILTER (stands) AS net_trips, coalesce(sum(finite_fare), 0) AS recorded_fare,
       coalesce(sum(finite_fare) FILTER (stands), 0) AS net_fare
FROM trips
GROUP BY ALL
