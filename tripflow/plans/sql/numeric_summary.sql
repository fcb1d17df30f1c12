-- Exact statistics of the four numeric columns, without NaN.
WITH names AS (
    SELECT unnest(['trip_distance', 'fare_amount', 'trip_duration', 'pickup_hour']) AS column_name
), observed AS (
    UNPIVOT (SELECT trip_distance, fare_amount, trip_duration, pickup_hour::DOUBLE AS pickup_hour FROM $valid_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM names LEFT JOIN (FROM observed WHERE NOT isnan(x)) USING (column_name)
GROUP BY ALL
