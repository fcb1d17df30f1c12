-- Valid trips that occur more than once.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       count(*) AS copies, count(DISTINCT source_file) AS file_count
FROM $valid_trips
GROUP BY ALL
HAVING copies > 1
