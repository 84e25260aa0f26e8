SELECT detection_id, row_number() OVER (point ORDER BY start_ms, scene_id)::INTEGER AS image_rank,
       least(3, count(*) OVER point)::INTEGER AS n_images, scene_id, complete AS has_bands
FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}
WHERE satellite = 'sentinel-2' AND clear
WINDOW point AS (PARTITION BY detection_id)
QUALIFY image_rank <= 3
