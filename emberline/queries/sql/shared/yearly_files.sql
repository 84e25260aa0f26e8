-- The yearly files, with their header, their number of records and whether they are readable.
SELECT file_id, name.code AS firms_sensor, name.country AS country, name.year::INTEGER AS file_year,
       header, coalesce(records, 0) AS records,
       coalesce(list_has_all(header, ['latitude', 'longitude', 'acq_date', 'acq_time'])
                AND coalesce(widest, 0) <= len(header), false) AS readable
FROM (SELECT file_id, string_split(header_line, ',') AS header,
             regexp_extract(file_name, '^(modis|viirs-snpp|viirs-jpss1)_(\d{4})_(.+)\.csv$',
                            ['code', 'year', 'country']) AS name
      FROM archive_files WHERE name['code'] <> '')
LEFT JOIN (SELECT file_id, count(*) AS records, max(len(fields)) AS widest
           FROM {{archive_records}} GROUP BY ALL) USING (file_id)
