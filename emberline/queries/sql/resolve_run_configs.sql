SELECT run_id, satellite IS NOT NULL AS sound, satellite, mission_start, buffer_m,
       coalesce(replace(string_split(csv_path, '/')[-1], '.csv', ''),
                firms_sensor || '_' || country) AS detecion_source,
       CASE WHEN satellite IS NOT NULL AND csv_path IS NULL THEN (
           SELECT count(*) FROM {{timed_detections}} d
           WHERE d.firms_sensor = r.firms_sensor AND d.country = r.country AND day >= mission_start)
       END AS points
FROM runs LEFT JOIN {{sound_runs}} r USING (run_id)
