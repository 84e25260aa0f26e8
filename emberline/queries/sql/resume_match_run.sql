SELECT latitude, longitude,
       strftime(epoch_ms(t), '%Y-%m-%dT%H:%M:%S') AS firms_date, {{start_as_text}} AS image_date,
       printf('%.2f', (start_ms - t) / 1000 / 3600)::DOUBLE AS date_diff_hours,
       logged_cloud AS cloud_pct, 'point_' || point_idx || '.png' AS thumbnail_file,
       satellite AS satellite_image_source, firms_sensor || '_' || country AS detecion_source
FROM {{matches}}
