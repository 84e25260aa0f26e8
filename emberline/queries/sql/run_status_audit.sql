WITH images AS (SELECT * FROM {{thumbnails}})
SELECT run_id, job_completed,
       (SELECT count(*) FROM feature_log l WHERE l.run_id = r.run_id) AS log_rows,
       (SELECT count(*) FROM {{kept_log}} l WHERE l.run_id = r.run_id) AS kept_rows,
       (SELECT count(*) FROM feature_log l ANTI JOIN images USING (run_id, thumbnail_file)
        WHERE l.run_id = r.run_id) AS dropped_rows,
       (SELECT count(*) FROM images i WHERE i.run_id = r.run_id) AS thumbnails,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM images i WHERE i.run_id = r.run_id)
           AS thumbnail_bytes,
       (SELECT count(*) FROM images i ANTI JOIN feature_log USING (run_id, thumbnail_file)
        WHERE i.run_id = r.run_id) AS unlogged_thumbnails,
       (SELECT count(*) FROM run_files f
        WHERE f.run_id = r.run_id AND (file_name NOT ILIKE '%.png' OR file_name LIKE '%/%')) AS other_files
FROM runs r
