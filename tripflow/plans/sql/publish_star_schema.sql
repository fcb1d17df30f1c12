-- The columns and size of each star table.
SELECT 'dim_time' AS table_name, 'time_id,pickup_date,pickup_hour,time_category' AS column_names,
       count(*) AS row_count
FROM $dim_time
UNION ALL
SELECT 'dim_location', 'location_id,borough,zone_name,service_zone', count(*) FROM $dim_location
UNION ALL
SELECT 'fact_weather', 'pickup_date,pickup_hour,temperature,precipitation,weathercode', count(*) FROM $fact_weather
UNION ALL
SELECT 'fact_taxi_trip',
       'tpep_pickup_datetime,tpep_dropoff_datetime,pickup_date,pickup_hour,pulocationid,dolocationid,'
           || 'trip_distance,fare_amount,trip_duration,trip_category',
       count(*)
FROM $fact_taxi_trip
