-- The matches of all satellites, with up to three images per detection.
SELECT *, least(candidates, 3)::INTEGER AS n_images,
       'point_' || point_idx || if(candidates > 1, '_' || image_rank, '') || '.png' AS thumbnail_file
FROM {{ranked_candidates}} WHERE image_rank <= 3 AND complete
