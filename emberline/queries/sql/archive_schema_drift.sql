WITH files AS (SELECT *, count(*) OVER (PARTITION BY firms_sensor) AS total
               FROM {{yearly_files}} WHERE readable),
named AS (SELECT *, list_position(header, column_name) AS place
          FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM files))
SELECT firms_sensor, column_name, count(DISTINCT file_id) AS files_with,
       total - files_with AS files_without, min(file_year) AS first_year, max(file_year) AS last_year,
       count(DISTINCT place) AS positions, count(*) FILTER (fields[place] <> '') AS filled_values
FROM named LEFT JOIN {{archive_records}} USING (file_id)
GROUP BY firms_sensor, column_name, total
