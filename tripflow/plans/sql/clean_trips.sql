-- The cleaned stage.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       month, trip_duration, pickup_hour, time_category, trip_category
FROM $valid_trips
