-- The log rows whose thumbnail exists, with the sensor and country of their source.
SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude,
                  if(isnan(cloud_pct), NULL, cloud_pct) AS cloud_pct,
                  if(isnan(date_diff_hours), NULL, date_diff_hours) AS date_diff_hours),
       string_split(detecion_source, '_')[1] AS firms_sensor,
       regexp_extract(detecion_source, '_(.*)', 1) AS country
FROM feature_log JOIN {{thumbnails}} USING (run_id, thumbnail_file)
