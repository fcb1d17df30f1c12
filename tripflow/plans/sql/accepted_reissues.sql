-- The reissued files that may replace their month.
SELECT source_file, month
FROM $validate_trip_files
WHERE delivery = 'reissue' AND empty_columns = ''
  AND regexp_full_match(source_file, 'yellow_tripdata_2025-\d\d\.parquet')
