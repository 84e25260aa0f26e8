SELECT first_id AS first_detection_id, day, arg_min(latitude, id) AS latitude,
       arg_min(longitude, id) AS longitude, arg_min(country, id) AS country, count(*) AS detections,
       count(DISTINCT firms_sensor) AS sensors, epoch_ms(min(t)) AS first_seen,
       epoch_ms(max(t)) AS last_seen, max(frp) AS max_frp
FROM {{detection_fires}} GROUP BY first_id, day
