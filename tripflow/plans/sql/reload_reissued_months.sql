-- The ingested rows after accepted files have replaced their months.
SELECT * FROM $ingest_monthly_files ANTI JOIN $accepted_reissues USING (month)
UNION ALL
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount, month
FROM $delivered_rows SEMI JOIN $accepted_reissues USING (source_file)
WHERE delivery = 'reissue'
