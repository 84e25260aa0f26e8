-- For each of the samples (id, coordinates and t), the displayable scene nearest in time.
SELECT p.*, s.* EXCLUDE (footprint), count(*) OVER (PARTITION BY id) AS candidates
FROM samples p JOIN {{flat_scenes}} s
  ON s.start_ms >= p.t - 604800000 AND s.start_ms < p.t + 604800000 AND {{covers}}
WHERE satellite = 'sentinel-2' AND displayable
QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(start_ms - t), start_ms, scene_id) = 1
