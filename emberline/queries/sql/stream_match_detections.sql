SELECT detection_id, scene_id, epoch_ms(t) AS detected_at, epoch_ms(start_ms) AS scene_time,
       logged_cloud AS cloud_pct
FROM {{matches}}
