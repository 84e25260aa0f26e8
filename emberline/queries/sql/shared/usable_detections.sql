-- The detections with a valid place and time.
SELECT * FROM {{timed_detections}} WHERE located AND t IS NOT NULL
