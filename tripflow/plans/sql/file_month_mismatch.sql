-- Trips per file and pickup month, and how the two months relate.
SELECT source_file, pickup_month, month,
       CASE WHEN month IS NULL THEN 'unknown' WHEN pickup_month = month THEN 'on_time'
            WHEN pickup_month < month THEN 'late' ELSE 'early' END AS timing,
       count(*) AS trips, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM $valid_trips
GROUP BY ALL
