SELECT run_id::VARCHAR AS run_id, if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       nullif(firms_date, '') AS firms_date, nullif(image_date, '') AS image_date,
       if(isnan(date_diff_hours), NULL, date_diff_hours) AS date_diff_hours,
       if(isnan(cloud_pct), NULL, cloud_pct) AS cloud_pct,
       nullif(thumbnail_file, '') AS thumbnail_file,
       nullif(satellite_image_source, '') AS satellite_image_source,
       nullif(detecion_source, '') AS detecion_source
FROM feature_log
