-- Each weather payload with its four arrays and its status.
WITH documents AS (
    SELECT payload_id, fetched_at, try_cast(body AS JSON) AS document FROM weather_payloads
), members AS (
    SELECT *, [json_extract(document, '/hourly/' || name)
               FOR name IN ['time', 'temperature_2m', 'precipitation', 'weathercode']] AS members
    FROM documents
), arrays AS (
    SELECT *, [json_extract(m, '$$[*]') FOR m IN members IF json_type(m) = 'ARRAY'] AS arrays FROM members
)
SELECT payload_id, fetched_at,
       [if(regexp_full_match(t, '"\d{4}-\d\d-\d\dT\d\d:\d\d"') AND NOT starts_with(t, '"0000'),
           try_strptime(t, '"%Y-%m-%dT%H:%M"'), NULL) FOR t IN arrays[1]] AS times,
       arrays[2] AS temperatures, arrays[3] AS precipitations, arrays[4] AS codes,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN len(arrays) < 4 THEN 'incomplete'
            WHEN list_unique([len(a) FOR a IN arrays]) > 1 THEN 'ragged'
            WHEN list_count(times) < len(times)
                 OR len([v FOR v IN temperatures || precipitations
                         IF json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0
                 OR len([v FOR v IN codes IF json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) > 0
                 THEN 'bad_value'
            ELSE 'sound' END AS status
FROM arrays
