WITH requests AS (SELECT *, detection_id AS id, 1024 AS cells FROM {{matches}})
SELECT detection_id, scene_id, 'point_' || point_idx || '.png' AS thumbnail_file,
       red_sum IS NOT NULL AS ok, red_sum, green_sum, blue_sum
FROM requests LEFT JOIN {{thumbnail_sums}} USING (id)
