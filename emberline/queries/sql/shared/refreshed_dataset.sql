-- The merged dataset once the runs have replaced the sources that they collected again.
WITH collected AS (SELECT * FROM {{kept_log}})
SELECT 'new' AS origin, log_id AS origin_id, * EXCLUDE (log_id, run_id, size_bytes) FROM collected
UNION ALL BY NAME
SELECT 'stored' AS origin, row_order AS origin_id, f.* EXCLUDE (row_order, at_time, located, t, day)
FROM {{timed_features}} f ANTI JOIN collected c
  ON f.detecion_source IS NOT DISTINCT FROM c.detecion_source
 AND f.satellite_image_source IS NOT DISTINCT FROM c.satellite_image_source
