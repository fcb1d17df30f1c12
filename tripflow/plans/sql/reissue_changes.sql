-- Rows that reissued files keep, add and remove, per pickup date.
WITH earlier AS (
    SELECT source_file,
           tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount
    FROM raw_trips SEMI JOIN reissued_trips USING (source_file)
), later AS (
    SELECT source_file,
           tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount
    FROM reissued_trips
)
SELECT source_file, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       count(*) FILTER (fate = 'unchanged') AS unchanged_rows,
       count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows
FROM (
    SELECT *, 'unchanged' AS fate FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL
    SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
)
GROUP BY ALL
