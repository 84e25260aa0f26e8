SELECT run_id, point_idx, row_number() OVER (point ORDER BY start_ms, scene_id)::INTEGER AS image_rank,
       detection_id, scene_id,
       'point_' || point_idx || if(least(count(*) OVER point, max_images) > 1, '_' || image_rank, '')
           || '.png' AS thumbnail_file
FROM {{pending}} p JOIN {{flat_scenes}} s
  ON p.satellite = s.satellite AND {{covers}}
 AND start_ms >= t - max_hours * 3600000 AND start_ms < t + max_hours * 3600000
WHERE located AND (has_no_filter OR cloud < cloud_limit)
WINDOW point AS (PARTITION BY run_id, point_idx)
QUALIFY image_rank <= max_images AND complete
