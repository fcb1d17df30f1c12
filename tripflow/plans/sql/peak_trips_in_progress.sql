-- One sweep through all starts, ends and hour marks in time order.
WITH spans AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS begins, date_trunc('second', tpep_dropoff_datetime) AS ends
    FROM $valid_trips
), changes AS (
    SELECT begins AS moment, 1 AS change FROM spans
    UNION ALL
    SELECT ends, -1 FROM spans
    UNION ALL
    SELECT unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)), 0 FROM spans
), levels AS (
    SELECT moment, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS under_way,
           date_diff('second', moment, lead(moment) OVER (ORDER BY moment)) AS lasts
    FROM changes
    GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at, sum(under_way * lasts)::BIGINT AS trip_seconds
FROM levels
WHERE under_way > 0
GROUP BY ALL
