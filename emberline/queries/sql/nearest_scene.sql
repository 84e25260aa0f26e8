WITH samples AS (SELECT *, negative_id AS id FROM {{usable_negatives}})
SELECT negative_id, scene_id, epoch_ms(start_ms) AS scene_time, start_ms - t AS offset_ms, candidates
FROM {{nearest_scenes}}
