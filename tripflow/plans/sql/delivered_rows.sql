-- The rows of both deliveries, with what their file name says and whether they are valid trips.
SELECT *,
       nullif(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1), '') AS month,
       starts_with(source_file, 'yellow_tripdata_2025-') AND ends_with(source_file, '.parquet') AS name_matches,
       epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT
           - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS trip_seconds,
       trip_seconds IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
           AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL AS is_complete,
       is_complete AND trip_seconds BETWEEN 1 AND 18000
           AND least(pulocationid, dolocationid) > 0 AND least(trip_distance, fare_amount) > 0 AS is_valid
FROM (
    SELECT 'first' AS delivery, * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'reissue' AS delivery, * FROM reissued_trips
)
