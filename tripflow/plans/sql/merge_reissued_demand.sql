-- Zone-hour counts before and after accepted files replace their first delivery.
WITH counted AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date, hour(tpep_pickup_datetime) AS pickup_hour,
           pulocationid AS location_id, count(*) FILTER (delivery = 'first') AS old_demand,
           count(*) FILTER ((delivery = 'reissue') = is_replaced) AS total_demand
    FROM (SELECT *, source_file IN (SELECT source_file FROM $accepted_reissues) AS is_replaced FROM $delivered_rows)
    WHERE is_valid
    GROUP BY ALL
)
SELECT *, CASE WHEN old_demand = 0 THEN 'insert' WHEN total_demand = 0 THEN 'delete'
               WHEN old_demand = total_demand THEN 'keep' ELSE 'update' END AS change
FROM counted
WHERE old_demand + total_demand > 0
