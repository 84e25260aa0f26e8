SELECT detection_id, epoch_ms(t) AS detected_at,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
            WHEN NOT located THEN 'bad_position' WHEN day IS NULL THEN 'bad_date'
            WHEN t IS NULL THEN 'bad_time' ELSE 'ok' END AS verdict
FROM {{timed_detections}}
