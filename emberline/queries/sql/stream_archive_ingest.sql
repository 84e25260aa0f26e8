SELECT firms_sensor, country, acq_date, count(*) AS row_count,
       count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS located_rows
FROM {{archive_rows}} GROUP BY ALL
