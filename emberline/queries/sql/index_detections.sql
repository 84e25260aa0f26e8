SELECT detection_id, firms_sensor, country,
       row_number() OVER (PARTITION BY firms_sensor, country
           ORDER BY acq_date DESC, acq_time DESC NULLS LAST, detection_id) - 1 AS point_idx,
       acq_date, acq_time
FROM {{timed_detections}} WHERE day >= DATE '2013-02-11'
