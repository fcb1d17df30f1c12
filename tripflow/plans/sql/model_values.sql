-- The model's seven columns in long form. A column without rows stands once, with a null value.
WITH names AS (
    SELECT unnest(range(7)) AS place,
           unnest(['pickup_hour', 'location_id', 'temperature', 'precipitation', 'weathercode', 'day_of_week',
                   'total_demand']) AS column_name
), observed AS (
    SELECT (pickup_date, pickup_hour, location_id) AS zone_hour, in_training, unnest(range(7)) AS place,
           unnest([pickup_hour, location_id, temperature, precipitation, weathercode, day_of_week, total_demand]) AS x
    FROM $zone_hours
)
FROM names LEFT JOIN observed USING (place)
