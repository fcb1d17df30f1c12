-- Trips per pickup date and borough; a trip counts once per lookup row of its zone.
SELECT pickup_date, borough, count(*) AS total_trip
FROM $valid_trips JOIN $dim_location ON pulocationid = location_id
GROUP BY ALL
