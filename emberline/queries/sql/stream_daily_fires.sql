SELECT first_id AS first_detection_id, day, count(*) AS detections, epoch_ms(max(t)) AS last_seen
FROM {{detection_fires}} GROUP BY ALL
