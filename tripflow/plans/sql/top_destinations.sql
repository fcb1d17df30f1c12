-- The five most frequent destinations per zone and time of day.
SELECT pulocationid, time_category, row_number() OVER (origin ORDER BY count(*) DESC, dolocationid) AS place,
       dolocationid, count(*) AS trips, count(*) / sum(count(*)) OVER origin AS share
FROM $valid_trips
GROUP BY pulocationid, time_category, dolocationid
WINDOW origin AS (PARTITION BY pulocationid, time_category)
QUALIFY place <= 5
