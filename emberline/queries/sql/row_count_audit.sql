SELECT firms_sensor, country, count(*) AS rows_in,
       count(*) FILTER (day >= DATE '2015-07-01') AS kept, rows_in - kept AS dropped
FROM {{timed_detections}} GROUP BY firms_sensor, country
