-- The distance between each feature's distributions in the training months and in the requests.
WITH observed AS (
    SELECT column_name, true AS seen, if(in_training, x, NULL) AS x FROM $model_values
    WHERE column_name <> 'total_demand'
    UNION ALL
    SELECT column_name, false, x
    FROM (UNPIVOT $scoring_features ON COLUMNS(* EXCLUDE (request_id, bad_date, missing_features))
          INTO NAME column_name VALUE x)
), steps AS (
    SELECT *,
           count(x) FILTER (seen) OVER so_far / nullif(count(x) FILTER (seen) OVER whole, 0)
               - count(x) FILTER (NOT seen) OVER so_far / nullif(count(x) FILTER (NOT seen) OVER whole, 0) AS gap,
           x NOT BETWEEN min(x) FILTER (seen) OVER whole AND max(x) FILTER (seen) OVER whole AS outside
    FROM observed
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, count(x) FILTER (seen) AS training_count, count(x) FILTER (NOT seen) AS request_count,
       max(abs(gap)) AS max_gap, avg(outside::INTEGER) FILTER (NOT seen) AS outside_share
FROM steps
GROUP BY ALL
