WITH detections AS (SELECT *, line_id AS detection_id FROM {{archive_rows}}),
work AS (
    SELECT d.*, satellite, row_number() OVER (PARTITION BY firms_sensor, country, satellite
                  ORDER BY acq_date DESC, acq_time DESC NULLS LAST, file_year, line_id) - 1 AS point_idx
    FROM {{timed_detections}} d JOIN satellites ON day >= mission_start
    WHERE detection_id NOT IN {{excluded_ids}}),
ranked AS (
    SELECT p.*, start_ms, logged_cloud, complete, count(*) OVER point AS candidates,
           row_number() OVER (point ORDER BY start_ms, scene_id) AS image_rank
    FROM work p JOIN {{flat_scenes}} s ON p.satellite = s.satellite AND {{within_ten_hours}} AND {{covers}}
    WHERE located AND clear
    WINDOW point AS (PARTITION BY p.satellite, line_id))
SELECT latitude, longitude, strftime(epoch_ms(t), '%Y-%m-%dT%H:%M:%S') AS firms_date,
       {{start_as_text}} AS image_date,
       printf('%.2f', (start_ms - t) / 1000 / 3600)::DOUBLE AS date_diff_hours, logged_cloud AS cloud_pct,
       'point_' || point_idx || if(candidates > 1, '_' || image_rank, '') || '.png' AS thumbnail_file,
       satellite AS satellite_image_source, firms_sensor || '_' || country AS detecion_source
FROM ranked WHERE image_rank <= 3 AND complete
