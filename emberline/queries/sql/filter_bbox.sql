SELECT detection_id, firms_sensor, country, latitude, longitude, acq_date, acq_time
FROM detections WHERE latitude BETWEEN -33.8 AND -27.5 AND longitude BETWEEN -57.5 AND -49.0
