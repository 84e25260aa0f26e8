WITH first_images AS (
    WITH detections AS (SELECT * FROM main.detections WHERE landed_at < TIMESTAMP '2020-09-10'),
         scenes AS (SELECT * FROM main.scenes WHERE published_at < TIMESTAMP '2020-09-10'),
         requests AS (SELECT *, detection_id AS id, 1024 AS cells FROM {{matches}})
    SELECT id AS detection_id, true AS had_image FROM {{thumbnail_sums}}),
present_images AS (
    WITH requests AS (SELECT *, detection_id AS id, 1024 AS cells FROM {{matches}})
    SELECT id AS detection_id, red_sum, green_sum, blue_sum FROM {{thumbnail_sums}})
SELECT point_idx, detection_id, thumbnail_file, scene_id, had_image IS NOT NULL AS set_aside,
       red_sum, green_sum, blue_sum, red_sum IS NOT NULL AS ok
FROM {{match_changes}}
LEFT JOIN first_images USING (detection_id)
LEFT JOIN present_images USING (detection_id)
WHERE CASE WHEN had_image THEN change <> 'kept' ELSE change <> 'removed' END
