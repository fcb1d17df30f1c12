-- Valid trips that also occur with the negated fare.
WITH charged AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
           count(*) AS charges
    FROM $valid_trips
    GROUP BY ALL
), reversed AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
           -fare_amount AS fare_amount, count(*) AS reversals
    FROM raw_trips
    WHERE fare_amount < 0
    GROUP BY ALL
)
SELECT *, least(charges, reversals) AS cancelled FROM charged NATURAL JOIN reversed
