-- The detections that each resumable run has not logged, with their index and the run's settings.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                  ORDER BY acq_date DESC, acq_time DESC NULLS LAST, detection_id) - 1 AS point_idx
    FROM {{sound_runs}} JOIN {{timed_detections}} USING (firms_sensor, country)
    WHERE NOT job_completed AND csv_path IS NULL AND day >= mission_start)
ANTI JOIN (SELECT run_id, try_cast(regexp_extract(thumbnail_file, '^point_(0|[1-9]\d*)(_\d+)?\.png$', 1)
                                   AS BIGINT) AS point_idx
           FROM feature_log) USING (run_id, point_idx)
