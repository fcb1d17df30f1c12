-- The size of each output when only the year's files are ingested.
WITH trips AS (FROM $valid_trips WHERE name_matches)
SELECT 'taxi_processed' AS output_name, count(*) AS row_count, NULL::BIGINT AS trip_total FROM $ingest_monthly_files
UNION ALL
SELECT unnest(['taxi_cleaned', 'taxi_weather', 'fact_taxi_trip']), count(*), NULL FROM trips
UNION ALL
SELECT unnest(['dim_time', 'fact_weather']), count(DISTINCT (pickup_date, pickup_hour)), NULL FROM trips
UNION ALL
SELECT 'dim_location', count(*), NULL FROM zone_lookup
UNION ALL
SELECT 'total_trips_per_zone', count(DISTINCT pulocationid), count(*) FROM trips
UNION ALL
SELECT 'total_trips_per_borough', count(DISTINCT [borough]), count(*)
FROM trips JOIN $dim_location ON pulocationid = location_id
UNION ALL
SELECT 'fact_predicted_demand', count(DISTINCT (pickup_date, pickup_hour, pulocationid)), count(*)
FROM trips
WHERE month(tpep_pickup_datetime) <= 3
