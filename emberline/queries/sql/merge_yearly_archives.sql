SELECT * EXCLUDE (line_id) FROM {{archive_rows}}
