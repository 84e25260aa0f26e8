WITH pairs AS (
    SELECT row_order, scene_id, (start_ms - t) / 3600000 AS hours
    FROM {{usable_features}} p JOIN {{flat_scenes}} s
      ON s.start_ms >= p.t - 2592000000 AND s.start_ms < p.t + 2592000000 AND {{covers}}
    WHERE satellite = 'sentinel-2' AND clear AND complete)
SELECT row_order,
       first(scene_id ORDER BY hours DESC, scene_id) FILTER (hours < -10) AS before_scene_id,
       max(hours) FILTER (hours < -10) AS before_hours,
       first(scene_id ORDER BY hours, scene_id) FILTER (hours >= 10) AS after_scene_id,
       min(hours) FILTER (hours >= 10) AS after_hours
FROM {{usable_features}} LEFT JOIN pairs USING (row_order) GROUP BY ALL
