WITH expected AS (
    SELECT country, sensor.code AS firms_sensor, unnest(range(sensor.since, 2025))::INTEGER AS file_year
    FROM (SELECT DISTINCT country,
                 unnest([{code: 'modis', since: 2000}, {code: 'viirs-snpp', since: 2012},
                         {code: 'viirs-jpss1', since: 2018}]) AS sensor
          FROM {{yearly_files}}))
SELECT country, firms_sensor, file_year,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN NOT readable THEN 'unreadable'
            WHEN records = 0 THEN 'empty' ELSE 'present' END AS status,
       if(readable, records, 0) AS row_count
FROM expected LEFT JOIN {{yearly_files}} USING (country, firms_sensor, file_year)
