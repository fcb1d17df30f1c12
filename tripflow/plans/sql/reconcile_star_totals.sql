-- Monthly trips against their lookup matches, weather and demand.
WITH trips AS (
    SELECT *, (SELECT count(*) FROM zone_lookup WHERE locationid = pulocationid) AS matches FROM $trips_with_weather
), demand AS (
    SELECT pickup_date[:7] AS pickup_month, sum(total_demand) AS demand_trips FROM $hourly_demand GROUP BY ALL
)
SELECT pickup_month, count(*) AS fact_trips, count(DISTINCT (pickup_date, pickup_hour)) AS trip_hours,
       sum(matches)::BIGINT AS borough_trips, count(*) FILTER (matches = 0) AS unknown_zone_trips,
       sum(greatest(matches - 1, 0))::BIGINT AS surplus_matches,
       count(*) FILTER (coalesce(temperature_2m, precipitation, weathercode) IS NULL) AS trips_without_weather,
       coalesce(max(demand_trips), 0)::BIGINT AS demand_trips
FROM trips LEFT JOIN demand USING (pickup_month)
GROUP BY ALL
