SELECT firms_sensor, latitude, longitude, epoch_ms(t) AS detected_at, detection_id, country, frp,
       product_version, count(*) OVER observation AS deliveries,
       min(landed_at) OVER observation AS first_landed_at
FROM {{usable_detections}}
WINDOW observation AS (PARTITION BY firms_sensor, latitude, longitude, t)
QUALIFY row_number() OVER (observation ORDER BY landed_at DESC, detection_id DESC) = 1
