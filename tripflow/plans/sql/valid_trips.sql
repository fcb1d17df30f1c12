-- The valid trips of the first delivery, with everything that reports group them by.
SELECT source_file, month, name_matches, trip_seconds,
       tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       trip_seconds / 60 AS trip_duration,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       hour(tpep_pickup_datetime) AS pickup_hour,
       isodow(tpep_pickup_datetime) - 1 AS day_of_week,
       if(pickup_hour BETWEEN 5 AND 11, 'Pagi', if(pickup_hour BETWEEN 12 AND 17, 'Siang', 'Malam')) AS time_category,
       if(trip_distance < 3, 'Pendek', if(trip_distance < 10, 'Sedang', 'Jauh')) AS trip_category,
       if(isfinite(fare_amount), fare_amount, NULL) AS finite_fare
FROM $delivered_rows
WHERE delivery = 'first' AND is_valid
