-- The non-blank lines of the archive as fields.
SELECT file_id, line_id, string_split(line_text, ',') AS fields
FROM archive_lines WHERE trim(line_text, ' ') <> ''
