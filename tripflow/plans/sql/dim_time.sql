-- Hours with a trip, numbered in time order.
SELECT row_number() OVER (ORDER BY pickup_date, pickup_hour) AS time_id, pickup_date, pickup_hour, time_category
FROM $valid_trips
GROUP BY pickup_date, pickup_hour, time_category
