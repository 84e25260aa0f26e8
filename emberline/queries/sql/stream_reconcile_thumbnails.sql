SELECT log_id, run_id, thumbnail_file, size_bytes FROM {{kept_log}}
