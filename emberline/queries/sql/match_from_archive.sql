WITH detections AS (SELECT * FROM {{archive_rows}}),
work AS (
    SELECT *, row_number() OVER (PARTITION BY firms_sensor, country
                  ORDER BY acq_date DESC, acq_time DESC NULLS LAST, file_year, line_id) - 1 AS point_idx
    FROM {{timed_detections}} WHERE day >= DATE '2015-07-01')
SELECT latitude, longitude, strftime(epoch_ms(t), '%Y-%m-%dT%H:%M:%S') AS firms_date,
       {{start_as_text}} AS image_date,
       printf('%.2f', (start_ms - t) / 1000 / 3600)::DOUBLE AS date_diff_hours,
       logged_cloud AS cloud_pct, 'point_' || point_idx || '.png' AS thumbnail_file,
       satellite AS satellite_image_source, firms_sensor || '_' || country AS detecion_source
FROM work p JOIN {{flat_scenes}} s ON {{within_ten_hours}} AND {{covers}}
WHERE located AND satellite = 'sentinel-2' AND clear
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY start_ms, scene_id) = 1 AND complete
