SELECT detection_id, scene_id, greatest(landed_at, published_at) AS available_at
FROM {{usable_detections}} p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}
WHERE satellite = 'sentinel-2' AND clear AND complete
  AND abs(epoch_us(published_at) - epoch_us(landed_at)) <= 72 * 3600000000
