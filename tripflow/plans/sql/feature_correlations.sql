-- Pearson correlation of every two columns of the demand table.
WITH observed AS (SELECT * REPLACE (if(in_training, x, NULL) AS x) FROM $model_values)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       if(count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1,
          corr(a.x, b.x), NULL) AS correlation
FROM observed AS a
JOIN observed AS b ON a.zone_hour IS NOT DISTINCT FROM b.zone_hour AND a.place < b.place
GROUP BY ALL
