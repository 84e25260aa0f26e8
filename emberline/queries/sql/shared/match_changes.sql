-- How each match of the first delivery's run changes once the rest has arrived.
WITH numbered AS (
    SELECT detection_id, row_number() OVER (ORDER BY landed_at >= TIMESTAMP '2020-09-10',
               acq_date DESC, acq_time DESC NULLS LAST, detection_id) - 1 AS point_idx
    FROM {{timed_detections}} WHERE day >= DATE '2015-07-01'),
earlier AS (
    WITH detections AS (SELECT * FROM main.detections WHERE landed_at < TIMESTAMP '2020-09-10'),
         scenes AS (SELECT * FROM main.scenes WHERE published_at < TIMESTAMP '2020-09-10')
    SELECT detection_id, scene_id AS old_scene_id FROM {{matches}})
SELECT detection_id, point_idx, 'point_' || point_idx || '.png' AS thumbnail_file, old_scene_id, scene_id,
       CASE WHEN old_scene_id IS NULL THEN 'added' WHEN scene_id IS NULL THEN 'removed'
            WHEN scene_id = old_scene_id THEN 'kept' ELSE 'replaced' END AS change
FROM earlier FULL JOIN (SELECT detection_id, scene_id FROM {{matches}}) USING (detection_id)
JOIN numbered USING (detection_id)
