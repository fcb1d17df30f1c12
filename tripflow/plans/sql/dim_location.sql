-- The zone lookup with missing-value tokens as nulls.
WITH missing AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
)
SELECT locationid AS location_id,
       if(borough IN (FROM missing), NULL, borough) AS borough,
       if(zone IN (FROM missing), NULL, zone) AS zone_name,
       if(service_zone IN (FROM missing), NULL, service_zone) AS service_zone
FROM zone_lookup
