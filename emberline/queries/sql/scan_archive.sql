SELECT file_name, firms_sensor, country, file_year,
       (SELECT count(*) FROM {{archive_records}} r WHERE r.file_id = f.file_id) AS row_count,
       CASE WHEN firms_sensor IS NULL THEN 'not a yearly file'
            WHEN coalesce(header_line, '') = '' THEN 'no header'
            WHEN NOT list_has_all(header, ['latitude', 'longitude', 'acq_date', 'acq_time'])
                THEN 'lacks columns'
            WHEN NOT readable THEN 'line wider than header' END AS problem
FROM archive_files f LEFT JOIN {{yearly_files}} USING (file_id)
