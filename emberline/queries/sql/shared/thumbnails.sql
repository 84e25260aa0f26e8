-- The run files that are thumbnails.
SELECT run_id, file_name AS thumbnail_file, size_bytes
FROM run_files WHERE file_name ILIKE '%.png' AND file_name NOT LIKE '%/%'
