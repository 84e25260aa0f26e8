WITH requests AS (SELECT * FROM {{matches}}),
cells AS (
    SELECT *, unnest(range(x_min, x_max + 1)) AS x
    FROM (SELECT detection_id, band, scene_id, x_min, x_max, y_min, y_max,
                 unnest(range(y_min, y_max + 1)) AS y
          FROM {{chip_windows}} JOIN (SELECT DISTINCT scene_id, band FROM scene_blocks) USING (scene_id)))
SELECT detection_id, band, scene_id, x_min, y_min, x_max - x_min + 1 AS width,
       y_max - y_min + 1 AS height, list(v ORDER BY y, x) AS samples
FROM cells LEFT JOIN {{pixels}} USING (scene_id, band, x, y) GROUP BY ALL HAVING count(v) > 0
