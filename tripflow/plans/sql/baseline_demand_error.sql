-- Monthly errors of forecasting by historical means.
WITH demand AS (FROM $zone_hours), history AS (FROM demand WHERE in_training), errors AS (
    SELECT pickup_month, total_demand, total_demand - coalesce(
               (SELECT avg(h.total_demand) FROM history AS h
                WHERE h.location_id = d.location_id AND h.day_of_week = d.day_of_week
                  AND h.pickup_hour = d.pickup_hour),
               (SELECT avg(h.total_demand) FROM history AS h WHERE h.location_id = d.location_id),
               (SELECT avg(h.total_demand) FROM history AS h),
               0) AS miss
    FROM demand AS d
    WHERE NOT in_training
)
SELECT pickup_month, count(*) AS demand_rows, avg(abs(miss)) AS mae,
       100 * (1 - avg(miss * miss) / nullif(var_pop(total_demand), 0)) AS r2_pct
FROM errors
GROUP BY ALL
