SELECT detection_id, firms_sensor, country, acq_date, acq_time
FROM detections ANTI JOIN {{excluded_ids}} USING (detection_id)
