-- Each zone's monthly rank next to that of the month before.
WITH ranked AS (
    SELECT pickup_month, pulocationid AS location_id, count(*) AS trips,
           rank() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC) AS zone_rank
    FROM $valid_trips
    GROUP BY pickup_month, pulocationid
)
SELECT this.*, coalesce(previous.trips, 0) AS previous_trips, previous.zone_rank AS previous_rank,
       this.trips / previous.trips AS growth_factor
FROM ranked AS this
LEFT JOIN ranked AS previous
       ON previous.location_id = this.location_id
      AND previous.pickup_month = strftime((this.pickup_month || '-01')::DATE - 1, '%Y-%m')
