-- Each zone's pickups per wet and per dry hour.
WITH weather AS (FROM $load_hourly_weather), rates AS (
    SELECT pulocationid AS location_id,
           count(*) FILTER (precipitation > 0) AS wet_trips, count(*) FILTER (precipitation <= 0) AS dry_trips,
           wet_trips / nullif((SELECT count(*) FROM weather WHERE precipitation > 0), 0) AS wet_rate,
           dry_trips / nullif((SELECT count(*) FROM weather WHERE precipitation <= 0), 0) AS dry_rate
    FROM $trips_with_weather
    WHERE precipitation IS NOT NULL
    GROUP BY pulocationid
)
SELECT *, wet_rate / nullif(dry_rate, 0) AS wet_ratio FROM rates
