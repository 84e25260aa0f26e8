SELECT detection_id, count(*) OVER (PARTITION BY detection_id) AS scenes, scene_id, satellite,
       (east - west + if(east < west, 360, 0)) / grid_size AS pixel_degrees
FROM {{usable_detections}} p
JOIN (SELECT *, properties.time_start AS start_ms FROM scenes
      WHERE grid_size > 0 AND NOT (isnan(west) OR isnan(east) OR isnan(north))) s
  ON {{within_ten_hours}} AND {{covers}}
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY pixel_degrees, start_ms, scene_id) = 1
