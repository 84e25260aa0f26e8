-- The matches of a run with the default settings.
SELECT * FROM {{ranked_candidates}} WHERE satellite = 'sentinel-2' AND image_rank = 1 AND complete
