SELECT run_id, latitude, longitude, nullif(firms_date, '') AS firms_date,
       nullif(image_date, '') AS image_date, date_diff_hours, cloud_pct, thumbnail_file,
       nullif(satellite_image_source, '') AS satellite_image_source,
       nullif(detecion_source, '') AS detecion_source,
       if(detecion_source <> '', firms_sensor, NULL) AS firms_sensor,
       if(detecion_source <> '', country, NULL) AS country
FROM {{kept_log}}
