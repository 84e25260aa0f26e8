SELECT run_id, thumbnail_file,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN logged IS NULL THEN 'orphan'
            WHEN size_bytes = 0 THEN 'empty' END AS problem,
       coalesce(logged, 0) AS log_rows, size_bytes
FROM (SELECT run_id, thumbnail_file, count(*) AS logged FROM feature_log
      WHERE thumbnail_file IS NOT NULL GROUP BY ALL)
FULL JOIN {{thumbnails}} USING (run_id, thumbnail_file)
WHERE problem IS NOT NULL
