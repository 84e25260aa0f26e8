WITH found AS (
    SELECT detection_id, satellite, count(*) AS scenes,
           first(complete ORDER BY start_ms, scene_id) FILTER (clear) AS complete
    FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}
    GROUP BY ALL)
SELECT satellite, firms_sensor,
       CASE WHEN day IS NULL THEN 'undated' WHEN day < mission_start THEN 'before_mission'
            WHEN NOT located OR t IS NULL THEN 'unusable' WHEN found.scenes IS NULL THEN 'no_scene'
            WHEN complete IS NULL THEN 'cloudy' WHEN NOT complete THEN 'missing_bands'
            ELSE 'matched' END AS outcome,
       count(*) AS detections
FROM (SELECT *, unnest((SELECT list(satellite) FROM satellites)) AS satellite FROM {{timed_detections}})
JOIN satellites USING (satellite) LEFT JOIN found USING (detection_id, satellite)
GROUP BY ALL
