SELECT run_id, thumbnail_file, log_id, try_cast(name.idx AS BIGINT) AS point_idx,
       CASE WHEN name.idx <> '' THEN coalesce(try_cast(name.rank AS INTEGER), 1) END AS image_rank,
       firms_date, image_date, count(*) OVER image AS copies
FROM (SELECT *, regexp_extract(thumbnail_file, '^point_(\d+)(?:_(\d+))?\.png$', ['idx', 'rank']) AS name
      FROM feature_log WHERE thumbnail_file IS NOT NULL)
WINDOW image AS (PARTITION BY run_id, thumbnail_file)
QUALIFY log_id = max(log_id) OVER image
