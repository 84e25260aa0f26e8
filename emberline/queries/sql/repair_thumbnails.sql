WITH scenes AS (SELECT * FROM run_scenes), scene_blocks AS (SELECT * FROM run_blocks),
lacking AS (
    SELECT l.*, log_id AS id, if(size_bytes IS NULL, 'missing', 'empty') AS problem,
           satellite, thumb_size, buffer_m,
           lower(thumbnail_file) LIKE '%.png' AND thumbnail_file NOT LIKE '%/%' AS well_named
    FROM feature_log l LEFT JOIN {{thumbnails}} USING (run_id, thumbnail_file)
    LEFT JOIN (SELECT * FROM {{sound_runs}} WHERE thumb_size > 0 AND buffer_m > 0) USING (run_id)
    WHERE thumbnail_file IS NOT NULL AND coalesce(size_bytes, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY run_id, thumbnail_file ORDER BY log_id DESC) = 1),
shown AS (
    SELECT id, well_named, latitude, longitude, thumb_size AS cells, p.buffer_m, s.* EXCLUDE (buffer_m)
    FROM lacking p JOIN {{flat_scenes}} s ON p.satellite = s.satellite AND {{covers}}
     AND s.start_ms * 1000 = epoch_us(try_cast(image_date AS TIMESTAMP))
    WHERE regexp_full_match(image_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scene_id) = 1),
requests AS (SELECT * FROM shown WHERE well_named)
SELECT run_id, thumbnail_file, problem, scene_id,
       CASE WHEN satellite IS NULL THEN 'bad_settings' WHEN NOT well_named THEN 'bad_name'
            WHEN scene_id IS NULL THEN 'no_scene' WHEN red_sum IS NULL THEN 'no_pixels'
            ELSE 'repaired' END AS outcome,
       red_sum, green_sum, blue_sum
FROM lacking LEFT JOIN (SELECT id, scene_id FROM shown) USING (id)
LEFT JOIN {{thumbnail_sums}} USING (id)
