SELECT detection_id, scene_id, start_ms - t AS offset_ms
FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}
WHERE satellite = 'sentinel-2'
