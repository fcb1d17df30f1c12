-- Name, usable rows and empty columns of each delivered file.
SELECT delivery, source_file, name_matches, month, count(*) AS row_count,
       count(*) FILTER (NOT is_complete) AS incomplete_rows, count(*) FILTER (is_valid) AS valid_rows,
       concat_ws(',',
           if(count(tpep_pickup_datetime) = 0, 'tpep_pickup_datetime', NULL),
           if(count(tpep_dropoff_datetime) = 0, 'tpep_dropoff_datetime', NULL),
           if(count(pulocationid) = 0, 'pulocationid', NULL),
           if(count(dolocationid) = 0, 'dolocationid', NULL),
           if(count(trip_distance) = 0, 'trip_distance', NULL),
           if(count(fare_amount) = 0, 'fare_amount', NULL)
       ) AS empty_columns
FROM $delivered_rows
GROUP BY ALL
