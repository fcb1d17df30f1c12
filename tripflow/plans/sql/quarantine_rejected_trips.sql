-- The rows that cleaning drops and the rules they break.
SELECT source_file,
       tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       concat_ws(',',
           if(NOT is_complete, 'missing', NULL),
           if(trip_distance <= 0, 'distance', NULL),
           if(fare_amount <= 0, 'fare', NULL),
           if(trip_seconds < 1 OR trip_seconds > 18000, 'duration', NULL),
           if(pulocationid <= 0 OR dolocationid <= 0, 'zone', NULL)
       ) AS reasons
FROM $delivered_rows
WHERE delivery = 'first' AND NOT is_valid
