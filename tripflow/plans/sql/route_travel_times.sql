-- Mean, median and 90th percentile of minutes per route and time of day.
SELECT pulocationid, dolocationid, time_category, count(*) AS trips, avg(trip_duration) AS mean_duration,
       quantile_cont(trip_duration, 0.5) AS median_duration, quantile_cont(trip_duration, 0.9) AS p90_duration
FROM $valid_trips
GROUP BY ALL
