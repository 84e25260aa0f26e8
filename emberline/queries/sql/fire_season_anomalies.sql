WITH counts AS (
    SELECT country, firms_sensor, year(day) AS year, month(day) AS month, count(*) AS n
    FROM {{timed_detections}} WHERE day IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT *, unnest(range(1, 13)) AS month
    FROM (SELECT country, firms_sensor, unnest(range(min(year), max(year) + 1)) AS year
          FROM counts GROUP BY country, firms_sensor))
SELECT country, firms_sensor, year::INTEGER AS year, month::INTEGER AS month,
       coalesce(n, 0) AS detections,
       avg(coalesce(n, 0)) OVER (PARTITION BY country, firms_sensor, month ORDER BY year
                                 ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(n, 0) / nullif(baseline, 0) AS ratio
FROM calendar LEFT JOIN counts USING (country, firms_sensor, year, month)
