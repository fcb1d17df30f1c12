-- Departures and arrivals per zone and hour.
WITH movements AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id, unnest([false, true]) AS arrives,
           unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment
    FROM $valid_trips
), hourly AS (
    SELECT location_id, strftime(moment, '%Y-%m-%d') AS flow_date, hour(moment) AS flow_hour,
           count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM movements
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net_arrivals,
       (sum(arrivals - departures) OVER (PARTITION BY location_id, flow_date ORDER BY flow_hour))::BIGINT
           AS running_net
FROM hourly
