SELECT detection_id,
       CASE WHEN hotspot_type = 0 THEN false WHEN hotspot_type IN (1, 2, 3) THEN true END AS is_static,
       day >= DATE '2022-01-01' AS held_out
FROM {{timed_detections}} WHERE day IS NOT NULL
