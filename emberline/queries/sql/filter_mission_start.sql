SELECT detection_id, firms_sensor, country, latitude, longitude, acq_date, acq_time
FROM {{timed_detections}} WHERE day >= DATE '2015-07-01'
ORDER BY acq_date DESC, acq_time DESC NULLS LAST, detection_id
