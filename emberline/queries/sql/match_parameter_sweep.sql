WITH settings AS (
    SELECT *, unnest([10, 30, 60, 85]) AS cloud_limit
    FROM (SELECT unnest([1, 4, 10, 24, 72]) AS max_hours)),
pairs AS (
    SELECT detection_id, scene_id, start_ms - t AS offset_ms, cloud, complete
    FROM {{usable_detections}} p JOIN {{flat_scenes}} s
      ON s.start_ms BETWEEN p.t - 259200000 AND p.t + 259200000 AND {{covers}}
    WHERE satellite = 'sentinel-2' AND day >= DATE '2015-07-01'),
chosen AS (
    SELECT * FROM pairs JOIN settings
      ON cloud < cloud_limit AND offset_ms >= -max_hours * 3600000 AND offset_ms < max_hours * 3600000
    QUALIFY complete AND row_number() OVER (PARTITION BY max_hours, cloud_limit, detection_id
                                            ORDER BY offset_ms, scene_id) = 1)
SELECT max_hours, cloud_limit, count(scene_id) AS matches, count(DISTINCT scene_id) AS scenes_used,
       avg(abs(offset_ms) / 3600000) AS mean_abs_hours
FROM settings LEFT JOIN chosen USING (max_hours, cloud_limit) GROUP BY ALL
