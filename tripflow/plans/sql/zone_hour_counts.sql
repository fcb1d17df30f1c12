-- Trips per zone and hour in all months.
SELECT pickup_date, pickup_hour, location_id, total_demand FROM $zone_hours
