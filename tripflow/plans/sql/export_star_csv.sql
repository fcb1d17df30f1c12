-- Rows, nulls and distinct values of each column of each star table.
WITH counted AS (
    SELECT 'dim_time' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM $dim_time
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM $dim_location
    UNION ALL BY NAME
    SELECT 'fact_weather' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM $fact_weather
    UNION ALL BY NAME
    SELECT 'fact_taxi_trip' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM $fact_taxi_trip
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE counts)
