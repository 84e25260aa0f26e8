WITH samples AS (SELECT *, negative_id AS id FROM {{usable_negatives}}),
requests AS (SELECT *, 256 AS cells FROM {{nearest_scenes}})
SELECT negative_id, scene_id, thumbnail_file, red_sum, green_sum, blue_sum
FROM requests JOIN {{thumbnail_sums}} USING (id)
