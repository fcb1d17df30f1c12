-- The distance between each column's distributions in and outside the training months.
WITH steps AS (
    SELECT *,
           count(x) FILTER (in_training) OVER so_far / nullif(count(x) FILTER (in_training) OVER whole, 0)
               - count(x) FILTER (NOT in_training) OVER so_far
                   / nullif(count(x) FILTER (NOT in_training) OVER whole, 0) AS gap,
           x NOT BETWEEN min(x) FILTER (in_training) OVER whole AND max(x) FILTER (in_training) OVER whole AS outside
    FROM $model_values
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, count(x) FILTER (in_training) AS training_count, count(x) FILTER (NOT in_training) AS other_count,
       max(abs(gap)) AS max_gap, avg(outside::INTEGER) FILTER (NOT in_training) AS outside_share
FROM steps
GROUP BY ALL
