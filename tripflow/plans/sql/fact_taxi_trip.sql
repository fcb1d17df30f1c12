-- The trip fact.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date, pickup_hour, pulocationid, dolocationid,
       trip_distance, fare_amount, trip_duration, trip_category
FROM $valid_trips
