-- Demand rows, a fifth of them held out by a hash of the seed and their key.
SELECT pickup_date, pickup_hour, location_id, total_demand,
       ('0x' || md5(concat_ws('|', 42, pickup_date, pickup_hour, location_id))[:8])::BIGINT < 0.2 * 2 ** 32 AS held_out
FROM $hourly_demand
