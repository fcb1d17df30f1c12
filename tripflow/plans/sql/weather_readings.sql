-- Every reading of the sound payloads, ranked within its hour from the newest and from the oldest.
WITH readings AS (
    SELECT payload_id, fetched_at, generate_subscripts(times, 1) AS place, unnest(times) AS datetime,
           try_cast(unnest(temperatures) AS DOUBLE) AS temperature_2m,
           try_cast(unnest(precipitations) AS DOUBLE) AS precipitation,
           try_cast(unnest(codes) AS BIGINT) AS weathercode
    FROM $parsed_payloads
    WHERE status = 'sound'
)
SELECT *, strftime(datetime, '%Y-%m-%d') AS weather_date, hour(datetime) AS weather_hour,
       row_number() OVER (same_hour ORDER BY fetched_at DESC, payload_id DESC, place DESC) AS from_newest,
       row_number() OVER (same_hour ORDER BY fetched_at, payload_id, place) AS from_oldest
FROM readings
WINDOW same_hour AS (PARTITION BY date_trunc('hour', datetime))
