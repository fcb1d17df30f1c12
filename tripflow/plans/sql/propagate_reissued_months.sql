-- The size of each output by pickup date once the accepted reissues have replaced their months.
WITH kept AS (
    SELECT *, coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d'), 'unknown') AS day,
           if(isfinite(fare_amount) AND fare_amount > 0, fare_amount, 0) AS fare
    FROM $corrected_rows
), trips AS (FROM kept WHERE is_valid)
SELECT 'taxi_processed' AS output_name, day AS period_label, count(*) AS row_count, NULL::BIGINT AS trip_total,
       sum(fare) AS fare_total
FROM kept GROUP BY day
UNION ALL
SELECT unnest(['taxi_cleaned', 'taxi_weather', 'fact_taxi_trip']), day, count(*), NULL, sum(fare)
FROM trips GROUP BY day
UNION ALL
SELECT unnest(['dim_time', 'fact_weather']), day, count(DISTINCT hour(tpep_pickup_datetime)), NULL, NULL
FROM trips GROUP BY day
UNION ALL
SELECT 'dim_location', 'all', count(*), NULL, NULL FROM zone_lookup HAVING count(*) > 0
UNION ALL
SELECT 'total_trips_per_zone', 'all', count(DISTINCT pulocationid), count(*), NULL FROM trips HAVING count(*) > 0
UNION ALL
SELECT 'total_trips_per_borough', 'all', count(DISTINCT [borough]), count(*), NULL
FROM trips JOIN $dim_location ON pulocationid = location_id HAVING count(*) > 0
UNION ALL
SELECT 'fact_predicted_demand', day, count(DISTINCT (hour(tpep_pickup_datetime), pulocationid)), count(*), NULL
FROM trips WHERE month(tpep_pickup_datetime) <= 3 GROUP BY day
