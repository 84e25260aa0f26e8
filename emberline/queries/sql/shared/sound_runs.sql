-- The runs whose settings are sound, with those settings.
SELECT run_id, job_completed, satellite, mission_start, code AS firms_sensor,
       replace(config ->> 'COUNTRY', ' ', '_') AS country,
       if(lower(config ->> 'CSV_PATH') IN ('', 'null'), NULL, config ->> 'CSV_PATH') AS csv_path,
       coalesce(config -> 'BUFFER_METERS' ->> satellite,
                config -> 'BUFFER_METERS' ->> 'default')::INTEGER AS buffer_m,
       try_cast((config -> 'MAX_IMAGES_PER_POINT')::VARCHAR AS BIGINT) AS max_images,
       try_cast((config -> 'MAX_TIME_DIFF_HOURS')::VARCHAR AS BIGINT) AS max_hours,
       try_cast((config -> 'CLOUD_FILTER_PERCENTAGE')::VARCHAR AS BIGINT) AS cloud_limit,
       try_cast((config -> 'THUMB_SIZE')::VARCHAR AS BIGINT) AS thumb_size
FROM (SELECT *, try_cast(config_json AS JSON) AS config FROM runs)
JOIN satellites ON satellite = (config ->> 'IMAGES_SATELLITE')
JOIN (VALUES ('MODIS', 'modis'), ('VIIRS S-NPP', 'viirs-snpp'), ('VIIRS NOAA-20', 'viirs-jpss1'))
     codes(instrument, code) ON instrument = (config ->> 'FIRMS_INSTRUMENT')
WHERE country IS NOT NULL AND max_images + max_hours + cloud_limit IS NOT NULL
