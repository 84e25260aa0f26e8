-- Each satellite's clear scenes for each detection of its work list, ranked from the earliest.
SELECT p.* EXCLUDE (satellite), s.*,
       row_number() OVER (point ORDER BY start_ms, scene_id)::INTEGER AS image_rank,
       count(*) OVER point AS candidates
FROM (SELECT d.*, satellite,
             row_number() OVER (PARTITION BY satellite
                 ORDER BY acq_date DESC, acq_time DESC NULLS LAST, detection_id) - 1 AS point_idx
      FROM {{timed_detections}} d JOIN satellites ON day >= mission_start) p
JOIN (SELECT * EXCLUDE (footprint) FROM {{flat_scenes}}) s
  ON p.satellite = s.satellite AND {{within_ten_hours}} AND {{covers}}
WHERE located AND clear
WINDOW point AS (PARTITION BY s.satellite, detection_id)
