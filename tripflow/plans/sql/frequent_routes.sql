-- Routes with at least a thousandth of all trips.
SELECT pulocationid, dolocationid, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM $valid_trips
GROUP BY pulocationid, dolocationid
QUALIFY 1000 * estimated_trips >= all_trips
