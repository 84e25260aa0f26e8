SELECT detection_id, firms_sensor, latitude, longitude, epoch_ms(t) AS detected_at, frp, landed_at
FROM {{usable_detections}}
QUALIFY row_number() OVER (PARTITION BY firms_sensor, latitude, longitude, t
                           ORDER BY landed_at, detection_id) = 1
