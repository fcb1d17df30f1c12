-- Each zone's daily trips against its earlier days.
WITH daily AS (
    SELECT pulocationid AS location_id, pickup_month, pickup_date, pickup_date::DATE AS day, count(*) AS trips
    FROM $valid_trips
    GROUP BY ALL
)
SELECT today.location_id, today.pickup_date, today.trips,
       sum(if(today.day - past.day < 7, past.trips, 0)) / 7 AS mean_7_days,
       sum(if(today.day - past.day = 7, past.trips, 0))::BIGINT AS trips_week_before,
       sum(if(today.pickup_month = past.pickup_month, past.trips, 0))::BIGINT AS month_to_date
FROM daily AS today
JOIN daily AS past ON past.location_id = today.location_id AND past.day <= today.day
GROUP BY ALL
