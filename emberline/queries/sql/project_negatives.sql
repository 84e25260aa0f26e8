SELECT id AS row_order, latitude, longitude,
       strftime(epoch_ms(t), '%Y-%m-%dT%H:%M:%S') AS image_date, thumbnail_file,
       'sentinel-2' AS satellite_image_source, country, firms_sensor
FROM {{drawn_samples}}
