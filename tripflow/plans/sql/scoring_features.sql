-- Each request's six features and what is missing from them.
WITH dated AS (
    SELECT *, if(regexp_full_match(pickup_date, '\d{4}-\d\d-\d\d') AND pickup_date >= '0001',
                 try_cast(pickup_date AS DATE), NULL) AS pickup_day
    FROM score_requests
), features AS (
    SELECT request_id, pickup_hour::DOUBLE AS pickup_hour, location_id::DOUBLE AS location_id,
           if(isnan(temperature), NULL, temperature) AS temperature,
           if(isnan(precipitation), NULL, precipitation) AS precipitation,
           if(isnan(weathercode), NULL, weathercode) AS weathercode,
           (isodow(pickup_day) - 1)::DOUBLE AS day_of_week,
           pickup_date IS NOT NULL AND pickup_day IS NULL AS bad_date
    FROM dated
)
SELECT *, concat_ws(',',
           if(pickup_hour IS NULL, 'pickup_hour', NULL), if(location_id IS NULL, 'location_id', NULL),
           if(temperature IS NULL, 'temperature', NULL), if(precipitation IS NULL, 'precipitation', NULL),
           if(weathercode IS NULL, 'weathercode', NULL), if(day_of_week IS NULL, 'day_of_week', NULL)
       ) AS missing_features
FROM features
