-- Row counts from raw to enriched trips.
SELECT 'raw' AS stage, count(*) AS row_count FROM raw_trips
UNION ALL
SELECT 'complete', count(*) FROM $delivered_rows WHERE delivery = 'first' AND is_complete
UNION ALL
SELECT 'cleaned', count(*) FROM $clean_trips
UNION ALL
SELECT 'enriched', count(*) FROM $enrich_with_weather
