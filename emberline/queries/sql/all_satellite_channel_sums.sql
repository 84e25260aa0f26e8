WITH requests AS (
    SELECT *, satellite || '/' || thumbnail_file AS id, 256 AS cells FROM {{all_satellite_matches}})
SELECT satellite, thumbnail_file, detection_id, scene_id, red_sum, green_sum, blue_sum
FROM requests JOIN {{thumbnail_sums}} USING (id)
