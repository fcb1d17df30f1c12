-- The rows of the year's files with their file month.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount, month
FROM $delivered_rows
WHERE delivery = 'first' AND name_matches
