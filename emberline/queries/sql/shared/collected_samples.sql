-- The no-fire counterpart of each usable dataset row, with its scene and whether it renders.
WITH samples AS (SELECT * FROM {{drawn_samples}}),
requests AS (SELECT *, 1024 AS cells FROM {{nearest_scenes}})
SELECT id AS row_order, p.latitude, p.longitude,
       strftime(epoch_ms(p.t), '%Y-%m-%dT%H:%M:%S') AS image_date, scene_id,
       red_sum IS NOT NULL AS ok, p.thumbnail_file, 'sentinel-2' AS satellite_image_source,
       p.country, p.firms_sensor
FROM samples p LEFT JOIN requests USING (id) LEFT JOIN {{thumbnail_sums}} USING (id)
