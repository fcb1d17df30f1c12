-- Zones in use without exactly one lookup row.
WITH trips AS (FROM $valid_trips)
SELECT location_id,
       (SELECT count(*) FROM zone_lookup WHERE locationid = location_id) AS lookup_rows,
       (SELECT count(*) FROM trips WHERE pulocationid = location_id) AS pickups,
       (SELECT count(*) FROM trips WHERE dolocationid = location_id) AS dropoffs
FROM (SELECT pulocationid AS location_id FROM trips UNION SELECT dolocationid FROM trips)
WHERE (SELECT count(*) FROM zone_lookup WHERE locationid = location_id) <> 1
